SELECT 'executive_summary' AS report_table, *
FROM (WITH report AS {{executive_summary}} FROM {{column_totals}})
UNION ALL
SELECT 'monthly_trend_pivot' AS report_table, *
FROM (WITH report AS {{monthly_trend_pivot}} FROM {{column_totals}})
UNION ALL
SELECT 'monthly_attendance_alerts' AS report_table, *
FROM (WITH report AS {{monthly_attendance_alerts}} FROM {{column_totals}})
UNION ALL
SELECT 'therapist_directory' AS report_table, *
FROM (WITH report AS {{therapist_directory}} FROM {{column_totals}})
UNION ALL
SELECT 'department_scorecard' AS report_table, *
FROM (WITH report AS {{department_scorecard}} FROM {{column_totals}})
UNION ALL
SELECT 'therapist_department_scorecard' AS report_table, *
FROM (WITH report AS {{therapist_department_scorecard}} FROM {{column_totals}})
UNION ALL
SELECT 'city_summary' AS report_table, *
FROM (WITH report AS {{city_summary}} FROM {{column_totals}})
UNION ALL
SELECT 'referral_share' AS report_table, *
FROM (WITH report AS {{referral_share}} FROM {{column_totals}})
UNION ALL
SELECT 'clean_appointments' AS report_table, *
FROM (WITH report AS {{clean_appointments}} FROM {{column_totals}})
