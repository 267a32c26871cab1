SELECT department, count(patient_id) AS total_appointments,
    count(*) FILTER (attended) AS attended_count, avg(attended::INT) AS attendance_rate,
    avg(satisfaction_score) AS avg_satisfaction, coalesce(sum(revenue), 0) AS total_revenue,
    avg(wait_time_days) AS avg_wait_time
FROM clinic_data
WHERE department IS NOT NULL
GROUP BY 1
