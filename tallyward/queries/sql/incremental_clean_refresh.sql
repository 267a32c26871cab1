WITH delivered AS (
    FROM clinic_raw
    UNION ALL
    SELECT * EXCLUDE (file_name, line_no) FROM {{ingest_appointment_csv}}
),
dated_rows AS (WITH clinic_raw AS (FROM delivered) FROM {{normalize_dates}}),
donor_names AS {{greatest_names}}
FROM {{clean_appointments}}
