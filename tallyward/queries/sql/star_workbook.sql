SELECT 'Executive Summary' AS sheet, 'All' AS label,
    unnest(['total_patients', 'total_appointments', 'total_revenue', 'no_show_rate',
        'avg_satisfaction'])
        AS measure,
    unnest([total_patients, total_appointments, total_revenue, no_show_rate, avg_satisfaction])
        AS value
FROM {{star_summary}}
UNION ALL
SELECT 'Monthly Metrics', month, 'revenue', revenue FROM {{star_monthly_revenue}}
UNION ALL
SELECT 'Clinician Performance', clinician_name,
    unnest(['total_sessions', 'total_revenue']), unnest([total_sessions, total_revenue])
FROM {{clinician_performance}}
UNION ALL
SELECT 'Patient Demographics', gender, 'patient_count', patient_count FROM {{patients_by_gender}}
