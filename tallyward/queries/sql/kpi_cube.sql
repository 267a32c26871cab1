SELECT grouping(year) = 1 AS all_years, grouping(city) = 1 AS all_cities,
    grouping(department) = 1 AS all_departments, year, city, department,
    count(*) AS appointments, count(DISTINCT patient_id) AS patients,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(session_fee), 0) AS billed,
    avg(attended::INT) AS attendance_rate,
    avg(satisfaction_score) AS avg_satisfaction, avg(wait_time_days) AS avg_wait_days
FROM clinic_data
GROUP BY CUBE (year, city, department)
HAVING count(*) > 0
