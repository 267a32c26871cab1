WITH visits AS (SELECT count(*) AS n FROM clinic_data WHERE patient_id IS NOT NULL
    GROUP BY patient_id)
SELECT if(n = 1, 'Single Visit (Dropout Risk)', 'Returning Patient (2+ Visits)')
    AS retention_category,
    count(*) AS total_patients,
    round(10000 * count(*) / (SELECT count(*) FROM visits)) / 100 AS pct_of_total_base
FROM visits
GROUP BY 1
