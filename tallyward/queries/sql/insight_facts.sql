WITH busiest AS (
    SELECT department, count(patient_id) AS n FROM clinic_data WHERE department IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), best AS {{best_rated_therapist}}
SELECT count(*) AS total_appointments, coalesce(sum(revenue), 0) AS total_revenue,
    100 * count(*) FILTER (attended) / nullif(count(attended), 0) AS attendance_pct,
    100 * (1 - count(*) FILTER (attended) / nullif(count(*), 0)) AS dropout_risk_pct,
    avg(satisfaction_score) AS avg_satisfaction, avg(wait_time_days) AS avg_wait_days,
    (SELECT department FROM busiest) AS top_department,
    (SELECT n FROM busiest) AS top_department_appointments,
    (SELECT therapist_name FROM best) AS best_therapist,
    (SELECT avg_satisfaction FROM best) AS best_therapist_satisfaction
FROM clinic_data
