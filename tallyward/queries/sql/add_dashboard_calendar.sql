SELECT *,
    strftime(appointment_date, '%b') AS month_abbr,
    dayname(appointment_date) AS day_name,
    weekofyear(appointment_date)::INT AS week_num
FROM dated_rows
