SELECT *,
    CASE
        WHEN satisfaction_score > 5 THEN NULL
        WHEN satisfaction_score > 4.2 THEN 'High'
        WHEN satisfaction_score > 3.5 THEN 'Medium'
        WHEN satisfaction_score > 0 THEN 'Needs Improvement'
    END AS performance_band
FROM clinic_data
