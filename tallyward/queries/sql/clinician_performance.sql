SELECT clinician_name, count(*) AS total_sessions, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM master
WHERE clinician_name IS NOT NULL
GROUP BY 1
