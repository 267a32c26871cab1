SELECT year, month_num, age_group, count(*) AS appointment_count,
    (rank() OVER (PARTITION BY year, month_num ORDER BY count(*) DESC))::INT AS month_rank
FROM clinic_data
GROUP BY 1, 2, 3
