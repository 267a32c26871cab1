SELECT
    CASE
        WHEN wait_time_days <= 3 THEN '0-3 Days (Fast)'
        WHEN wait_time_days <= 7 THEN '4-7 Days (Standard)'
        ELSE '8+ Days (Delayed)'
    END AS wait_time_bucket,
    count(patient_id) AS patient_count,
    round(10000 * count(patient_id) / sum(count(*)) OVER ()) / 100 AS pct_of_total
FROM clinic_data
GROUP BY 1
