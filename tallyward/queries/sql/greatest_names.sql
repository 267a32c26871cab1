SELECT therapist_id, max(therapist_name) AS donor_name
FROM dated_rows
WHERE patient_age IS NULL OR patient_age BETWEEN 5 AND 100
GROUP BY ALL
