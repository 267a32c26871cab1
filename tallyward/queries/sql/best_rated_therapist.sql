SELECT therapist_name, avg(satisfaction_score) AS avg_satisfaction
FROM clinic_data
WHERE attended AND therapist_name IS NOT NULL AND satisfaction_score IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 1
