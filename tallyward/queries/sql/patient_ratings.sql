SELECT patient_id,
    avg(satisfaction_score) FILTER (satisfaction_score BETWEEN 1 AND 10) AS satisfaction,
    avg(improvement_index) FILTER (improvement_index BETWEEN 1 AND 10) AS improvement
FROM (SELECT DISTINCT * FROM feedback)
GROUP BY 1
