WITH clinic_data AS (
    FROM {{clean_appointments}} WHERE city IN ('Varnapet', 'Oskeldi', 'Tirumbra')
)
SELECT 'year_over_year_kpis' AS report_table, *
FROM (WITH report AS {{year_over_year_kpis}} FROM {{column_totals}})
UNION ALL
SELECT 'monthly_appointments' AS report_table, *
FROM (WITH report AS {{monthly_appointments}} FROM {{column_totals}})
UNION ALL
SELECT 'appointment_mix' AS report_table, *
FROM (WITH report AS {{appointment_mix}} FROM {{column_totals}})
UNION ALL
SELECT 'satisfaction_gauge' AS report_table, *
FROM (WITH report AS {{satisfaction_gauge}} FROM {{column_totals}})
UNION ALL
SELECT 'weekday_month_heatmap' AS report_table, *
FROM (WITH report AS {{weekday_month_heatmap}} FROM {{column_totals}})
UNION ALL
SELECT 'department_scorecard' AS report_table, *
FROM (WITH report AS {{department_scorecard}} FROM {{column_totals}})
UNION ALL
SELECT 'department_revenue_tree' AS report_table, *
FROM (WITH report AS {{department_revenue_tree}} FROM {{column_totals}})
UNION ALL
SELECT 'therapist_scorecard' AS report_table, *
FROM (WITH report AS {{therapist_scorecard}} FROM {{column_totals}})
UNION ALL
SELECT 'workload_satisfaction_trend' AS report_table, *
FROM (WITH report AS {{workload_satisfaction_trend}} FROM {{column_totals}})
UNION ALL
SELECT 'top_crisis_therapists' AS report_table, *
FROM (WITH report AS {{top_crisis_therapists}} FROM {{column_totals}})
UNION ALL
SELECT 'city_summary' AS report_table, *
FROM (WITH report AS {{city_summary}} FROM {{column_totals}})
UNION ALL
SELECT 'department_city_hierarchy' AS report_table, *
FROM (WITH report AS {{department_city_hierarchy}} FROM {{column_totals}})
UNION ALL
SELECT 'referral_attendance_counts' AS report_table, *
FROM (WITH report AS {{referral_attendance_counts}} FROM {{column_totals}})
UNION ALL
SELECT 'age_type_counts' AS report_table, *
FROM (WITH report AS {{age_type_counts}} FROM {{column_totals}})
UNION ALL
SELECT 'financial_kpis' AS report_table, *
FROM (WITH report AS {{financial_kpis}} FROM {{column_totals}})
UNION ALL
SELECT 'monthly_fees_by_status' AS report_table, *
FROM (WITH report AS {{monthly_fees_by_status}} FROM {{column_totals}})
UNION ALL
SELECT 'revenue_waterfall' AS report_table, *
FROM (WITH report AS {{revenue_waterfall}} FROM {{column_totals}})
UNION ALL
SELECT 'payment_status_distribution' AS report_table, *
FROM (WITH report AS {{payment_status_distribution}} FROM {{column_totals}})
UNION ALL
SELECT 'leakage_by_department' AS report_table, *
FROM (WITH report AS {{leakage_by_department}} FROM {{column_totals}})
UNION ALL
SELECT 'weekly_revenue' AS report_table, *
FROM (WITH report AS {{weekly_revenue}} FROM {{column_totals}})
UNION ALL
SELECT 'financial_pivot' AS report_table, *
FROM (WITH report AS {{financial_pivot}} FROM {{column_totals}})
