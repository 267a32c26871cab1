WITH uploaded AS (WITH clinic_raw AS {{ingest_appointment_csv}} FROM {{normalize_dates}}),
dated_rows AS (SELECT * EXCLUDE (file_name, line_no) FROM uploaded),
donor_names AS (
    SELECT therapist_id, last(therapist_name ORDER BY file_name, line_no) AS donor_name
    FROM uploaded
    WHERE therapist_name IS NOT NULL AND (patient_age IS NULL OR patient_age BETWEEN 5 AND 100)
    GROUP BY ALL
),
clinic_data AS {{clean_appointments}}
SELECT 'cleaning_audit' AS report_table, *
FROM (
    WITH clinic_raw AS {{ingest_appointment_csv}}, report AS {{cleaning_audit}}
    FROM {{column_totals}}
)
UNION ALL
SELECT 'bi_flat_export' AS report_table, *
FROM (WITH report AS {{bi_flat_export}} FROM {{column_totals}})
UNION ALL
SELECT 'insight_report' AS report_table, *
FROM (WITH report AS {{insight_report}} FROM {{column_totals}})
UNION ALL
FROM {{management_workbook}}
