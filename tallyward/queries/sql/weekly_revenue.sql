SELECT *, avg(revenue) OVER () AS avg_weekly_revenue
FROM (
    SELECT year, weekofyear(appointment_date)::INT AS week_num, coalesce(sum(revenue), 0) AS revenue
    FROM clinic_data
    GROUP BY ALL
)
