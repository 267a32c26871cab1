SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, count(patient_id) AS total_appointments,
    round(100 * sum(session_fee) / count(session_fee)) / 100 AS avg_session_fee,
    sum(revenue) AS total_revenue,
    round(10000 * count(*) FILTER (attended) / nullif(total_appointments, 0)) / 100
        AS attendance_rate_pct
FROM clinic_data
GROUP BY 1
