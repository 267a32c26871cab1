SELECT year AS appt_year, month_num AS appt_month, month AS month_name, month[1:3] AS month_abbr,
    count(patient_id) AS total_appointments, count(*) AS row_count
FROM clinic_data
GROUP BY ALL
