WITH received AS (
    SELECT DISTINCT * REPLACE (
        if(isnan(session_fee), NULL, session_fee) AS session_fee,
        if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score
    )
    FROM clinic_raw
)
SELECT strftime(appointment_date, '%Y-%m') AS month, department, count(*) AS appointments,
    coalesce(sum(session_fee) FILTER (payment_status = 'Paid' AND session_fee >= 0), 0) AS revenue,
    count(*) FILTER (session_fee < 0) AS unpriced,
    avg(attended::INT) AS attendance_rate, (attendance_rate < 0.8) IS TRUE AS is_alert
FROM (WITH clinic_raw AS (FROM received) FROM {{normalize_dates}})
WHERE patient_age IS NULL OR patient_age BETWEEN 5 AND 100
GROUP BY 1, 2
