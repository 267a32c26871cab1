SELECT count(*) AS total_appointments, coalesce(sum(revenue), 0) AS total_revenue,
    avg(attended::INT) AS attendance_rate,
    avg(satisfaction_score) AS avg_satisfaction, avg(wait_time_days) AS avg_wait_days,
    (
        SELECT department FROM clinic_data WHERE department IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS most_active_department,
    (
        SELECT therapist_name FROM clinic_data WHERE therapist_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS top_therapist
FROM clinic_data
