SELECT therapist_name, count(patient_id) AS total_sessions,
    100 * count(*) FILTER (attended) / nullif(count(attended), 0) AS attendance_pct,
    avg(satisfaction_score) AS avg_satisfaction, coalesce(sum(revenue), 0) AS revenue,
    count(*) FILTER (regexp_matches(lower(appointment_type), 'crisis|emergency'))
        AS crisis_sessions,
    CASE
        WHEN avg_satisfaction > 5 THEN NULL
        WHEN avg_satisfaction > 4.2 THEN 'High'
        WHEN avg_satisfaction > 3.5 THEN 'Medium'
        WHEN avg_satisfaction > 0 THEN 'Needs Improvement'
    END AS performance_band
FROM clinic_data
WHERE therapist_name IS NOT NULL
GROUP BY 1
