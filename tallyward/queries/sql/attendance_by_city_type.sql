SELECT city, appointment_type AS appt_type, count(patient_id) AS total_booked,
    count(*) FILTER (attended) AS total_attended,
    round(10000 * total_attended / nullif(total_booked, 0)) / 100 AS attendance_rate_pct
FROM clinic_data
GROUP BY 1, 2
