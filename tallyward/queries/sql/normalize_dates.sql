SELECT * FROM (
    SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(r.appointment_date, '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(r.appointment_date, '%d/%m/%Y')
            WHEN regexp_full_match(r.appointment_date, '\d{4}-\d{1,2}-\d{1,2}')
                THEN try_strptime(r.appointment_date, '%Y-%m-%d')
        END::DATE AS appointment_date
    ), r.appointment_date LIKE '%/%' AS date_fixed_flag
    FROM clinic_raw AS r
)
WHERE year(appointment_date) >= 1
