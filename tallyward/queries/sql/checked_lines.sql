-- Every line after a file's first, typed, with whether it and its file's header are valid.
WITH split AS (
    SELECT *,
        regexp_full_match(line_text, '(("([^"]|"")*"|[^",]*),){15}("([^"]|"")*"|[^",]*)')
            AS well_formed,
        [
            CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                THEN text END
            FOR text IN [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ]
        ] AS f
    FROM clinic_csv_lines
    WHERE line_no > 1
)
SELECT file_name, line_no,
    f[1] AS patient_id, f[2] AS appointment_date, f[3] AS therapist_name, f[4] AS therapist_id,
    f[5] AS department, f[6] AS appointment_type, try_cast(f[7] AS INT) AS patient_age,
    f[8] AS patient_gender, f[9] AS city, try_cast(f[10] AS INT) AS session_duration_mins,
    lower(f[11]) IN ('true', 'yes', '1') AS attended, try_cast(f[12] AS DOUBLE) AS session_fee,
    f[13] AS payment_status, try_cast(f[14] AS DOUBLE) AS satisfaction_score,
    try_cast(f[15] AS INT) AS wait_time_days, f[16] AS referral_source,
    coalesce(well_formed, false)
        AND len([x FOR x IN [f[7], f[10], f[15]]
            IF NOT regexp_full_match(x, '-?[0-9]{1,9}(\.0)?')]) = 0
        AND len([x FOR x IN [f[12], f[14]]
            IF NOT regexp_full_match(x, '-?[0-9]{1,9}(\.[0-9]+)?')]) = 0
        AND coalesce(lower(f[11]) IN ('true', 'yes', '1', 'false', 'no', '0'), true) AS line_ok,
    file_name IN {{files_with_header}} AS header_ok
FROM split
