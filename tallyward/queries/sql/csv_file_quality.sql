WITH files AS (
    SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines FROM clinic_csv_lines GROUP BY ALL
)
SELECT file_name, file_name IN {{files_with_header}} AS header_ok, data_lines,
    count(line_no) AS accepted_lines,
    data_lines - count(line_no) AS rejected_lines,
    count(*) FILTER (appointment_date LIKE '%/%') AS slash_dates,
    count(*) FILTER (session_fee < 0) AS negative_fees,
    count(*) FILTER (patient_age NOT BETWEEN 5 AND 100) AS invalid_ages,
    count(line_no) FILTER (therapist_name IS NULL) AS missing_names,
    count(satisfaction_score) FILTER (NOT attended) AS invalid_scores
FROM files LEFT JOIN {{ingest_appointment_csv}} USING (file_name)
GROUP BY file_name, data_lines
