SELECT therapist_name AS therapist, department,
    round(100 * sum(satisfaction_score) / count(satisfaction_score)) / 100 AS avg_satisfaction,
    count(patient_id) AS total_sessions
FROM clinic_data
WHERE attended
GROUP BY ALL
HAVING total_sessions >= 50
ORDER BY avg_satisfaction DESC NULLS LAST, therapist NULLS FIRST, department NULLS FIRST
LIMIT 3
