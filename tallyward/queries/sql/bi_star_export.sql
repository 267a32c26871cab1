SELECT 'powerbi_master_data' AS export_name, *
FROM (WITH exported AS (FROM master) FROM {{exported_totals}})
UNION ALL
SELECT 'dim_patients' AS export_name, *
FROM (WITH exported AS (FROM patients) FROM {{exported_totals}})
UNION ALL
SELECT 'dim_clinicians' AS export_name, *
FROM (WITH exported AS (FROM clinicians) FROM {{exported_totals}})
UNION ALL
SELECT 'fact_feedback' AS export_name, *
FROM (WITH exported AS (FROM feedback) FROM {{exported_totals}})
