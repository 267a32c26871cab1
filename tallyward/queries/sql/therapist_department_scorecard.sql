SELECT therapist_name, therapist_id, department, count(patient_id) AS total_sessions,
    avg(attended::INT) AS attendance_rate, avg(satisfaction_score) AS avg_satisfaction,
    coalesce(sum(revenue), 0) AS total_revenue,
    count(*) FILTER (appointment_type = 'Crisis Intervention') AS crisis_handled,
    CASE
        WHEN avg_satisfaction IS NULL THEN 'N/A'
        WHEN avg_satisfaction < 3 THEN 'Needs Improvement'
        WHEN avg_satisfaction <= 4 THEN 'Medium'
        ELSE 'High'
    END AS performance_band
FROM clinic_data
WHERE therapist_name IS NOT NULL AND therapist_id IS NOT NULL AND department IS NOT NULL
GROUP BY 1, 2, 3
