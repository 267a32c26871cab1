SELECT *,
    monthname(appointment_date) AS month,
    month(appointment_date)::INT AS month_num,
    year(appointment_date)::INT AS year,
    'Q' || quarter(appointment_date) AS quarter
FROM dated_rows
