SELECT count(*) AS total_appointments, coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    coalesce(avg(revenue), 0) AS revenue_per_appointment,
    (SELECT clinician_name FROM {{clinician_performance}} ORDER BY total_revenue DESC, 1 LIMIT 1)
        AS top_clinician
FROM master
