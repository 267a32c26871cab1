SELECT therapist_id, therapist_name, count(*) AS row_count,
    count(*) OVER (PARTITION BY therapist_id) AS names_of_id,
    count(*) OVER (PARTITION BY therapist_name) AS ids_of_name
FROM clinic_raw
WHERE therapist_id IS NOT NULL AND therapist_name IS NOT NULL
GROUP BY 1, 2
QUALIFY names_of_id > 1 OR ids_of_name > 1
