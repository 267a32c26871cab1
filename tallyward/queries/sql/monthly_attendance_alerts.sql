SELECT year, month_num, count(patient_id) AS appointments, coalesce(sum(revenue), 0) AS revenue,
    avg(attended::INT) AS attendance_rate, (attendance_rate < 0.8) IS TRUE AS is_alert
FROM clinic_data
GROUP BY 1, 2
