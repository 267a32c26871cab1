WITH visits AS (
    SELECT patient_id, appointment_date, min(appointment_date) OVER (PARTITION BY patient_id)
        AS started
    FROM clinic_data
    WHERE patient_id IS NOT NULL
), cohorts AS (
    SELECT strftime(started, '%Y-%m') AS cohort_month,
        date_diff('month', started, appointment_date)::INT AS months_since,
        count(DISTINCT patient_id) AS active_patients
    FROM visits
    GROUP BY ALL
)
SELECT *, first(active_patients) OVER (PARTITION BY cohort_month ORDER BY months_since)
    AS cohort_size,
    active_patients / cohort_size AS retention_rate
FROM cohorts
