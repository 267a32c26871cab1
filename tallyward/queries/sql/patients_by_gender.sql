SELECT gender, count(DISTINCT patient_id) AS patient_count
FROM master
WHERE gender IS NOT NULL
GROUP BY 1
