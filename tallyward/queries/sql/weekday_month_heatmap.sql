SELECT dayname(DATE '2023-12-31' + day::INT) AS day_name, day::INT AS day_order,
    count(*) FILTER (month_num = 1) AS appts_jan,
    count(*) FILTER (month_num = 2) AS appts_feb,
    count(*) FILTER (month_num = 3) AS appts_mar,
    count(*) FILTER (month_num = 4) AS appts_apr,
    count(*) FILTER (month_num = 5) AS appts_may,
    count(*) FILTER (month_num = 6) AS appts_jun,
    count(*) FILTER (month_num = 7) AS appts_jul,
    count(*) FILTER (month_num = 8) AS appts_aug,
    count(*) FILTER (month_num = 9) AS appts_sep,
    count(*) FILTER (month_num = 10) AS appts_oct,
    count(*) FILTER (month_num = 11) AS appts_nov,
    count(*) FILTER (month_num = 12) AS appts_dec
FROM range(1, 8) AS days(day) LEFT JOIN clinic_data ON isodow(appointment_date) = day
GROUP BY day
