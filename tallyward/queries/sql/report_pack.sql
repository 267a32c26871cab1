SELECT 'department_performance' AS report_table, *
FROM (WITH report AS {{department_performance}} FROM {{column_totals}})
UNION ALL
SELECT 'monthly_appointments' AS report_table, *
FROM (WITH report AS {{monthly_appointments}} FROM {{column_totals}})
UNION ALL
SELECT 'top_therapists' AS report_table, *
FROM (WITH report AS {{top_therapists}} FROM {{column_totals}})
UNION ALL
SELECT 'attendance_by_city_type' AS report_table, *
FROM (WITH report AS {{attendance_by_city_type}} FROM {{column_totals}})
UNION ALL
SELECT 'patient_retention' AS report_table, *
FROM (WITH report AS {{patient_retention}} FROM {{column_totals}})
UNION ALL
SELECT 'revenue_leakage' AS report_table, *
FROM (WITH report AS {{revenue_leakage}} FROM {{column_totals}})
UNION ALL
SELECT 'weekend_vs_weekday' AS report_table, *
FROM (WITH report AS {{weekend_vs_weekday}} FROM {{column_totals}})
UNION ALL
SELECT 'wait_time_distribution' AS report_table, *
FROM (WITH report AS {{wait_time_distribution}} FROM {{column_totals}})
UNION ALL
SELECT 'crisis_seasonality' AS report_table, *
FROM (WITH report AS {{crisis_seasonality}} FROM {{column_totals}})
UNION ALL
SELECT 'referral_effectiveness' AS report_table, *
FROM (WITH report AS {{referral_effectiveness}} FROM {{column_totals}})
