SELECT *, sum(revenue) OVER (ORDER BY year, month_num) AS cumulative_revenue
FROM (SELECT year, month_num, coalesce(sum(revenue), 0) AS revenue FROM clinic_data GROUP BY ALL)
