WITH kept AS (SELECT * FROM dated_rows WHERE patient_age IS NULL OR patient_age BETWEEN 5 AND 100)
UNPIVOT (
    SELECT
        (SELECT count(*) FROM clinic_raw) AS rows_before,
        (SELECT count(*) FROM clinic_raw) - (SELECT count(*) FROM dated_rows) AS unreadable_dates,
        (SELECT count(*) FROM dated_rows WHERE date_fixed_flag) AS slash_dates,
        (SELECT count(*) FROM dated_rows WHERE session_fee < 0) AS negative_fees,
        (SELECT count(*) FROM dated_rows WHERE patient_age NOT BETWEEN 5 AND 100) AS invalid_ages,
        (SELECT count(*) FROM kept WHERE therapist_name IS NULL) AS missing_names,
        (SELECT count(*) FROM kept WHERE NOT attended AND NOT isnan(satisfaction_score))
            AS invalid_scores,
        (SELECT count(*) FROM kept) - (SELECT count(*) FROM clinic_data) AS duplicate_rows,
        (SELECT count(*) FROM clinic_data) AS rows_after,
        (SELECT count(*) FROM clinic_raw) - (SELECT count(*) FROM clinic_data) AS rows_dropped
) ON COLUMNS(*) INTO NAME metric VALUE row_count
