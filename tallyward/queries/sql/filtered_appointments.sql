SELECT *,
    strftime(appointment_date, '%b') AS month_abbr,
    dayname(appointment_date) AS day_name,
    weekofyear(appointment_date)::INT AS week_num
FROM clinic_data
WHERE year = 2024 AND department IN ('Mood Care', 'Trauma Care', 'Sleep, Pain & Fatigue')
