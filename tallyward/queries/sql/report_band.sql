SELECT *,
    CASE
        WHEN satisfaction_score IS NULL THEN 'N/A'
        WHEN satisfaction_score < 3 THEN 'Needs Improvement'
        WHEN satisfaction_score <= 4 THEN 'Medium'
        ELSE 'High'
    END AS performance_band
FROM clinic_data
