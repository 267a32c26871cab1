SELECT count(DISTINCT patient_id) AS total_patients, count(*) AS total_appointments,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    count(*) FILTER (appointment_status = 'No-show') / nullif(count(*), 0) AS no_show_rate,
    (SELECT avg(satisfaction_score) FROM feedback WHERE satisfaction_score BETWEEN 1 AND 10)
        AS avg_satisfaction
FROM master
