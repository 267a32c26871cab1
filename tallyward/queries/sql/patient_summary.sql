WITH bookings AS (
    SELECT patient_id, count(*) AS booked,
        count(*) FILTER (appointment_status = 'Completed') AS held,
        count(*) FILTER (appointment_status = 'No-show') AS missed,
        min(appointment_date) AS first_date, max(appointment_date) AS last_date
    FROM (SELECT DISTINCT * FROM appointments)
    GROUP BY 1
), accounts AS (
    SELECT patient_id, sum(final_amount) AS billed,
        sum(final_amount) FILTER (payment_status = 'Pending') AS owed
    FROM (SELECT DISTINCT * FROM billing)
    GROUP BY 1
)
SELECT patient_id, coalesce(booked, 0) AS appointments, coalesce(held, 0) AS completed,
    coalesce(missed, 0) AS no_shows, first_date, last_date,
    coalesce(billed, 0)::DECIMAL(20, 2) AS invoiced, coalesce(owed, 0)::DECIMAL(20, 2) AS pending,
    satisfaction AS avg_satisfaction, improvement AS avg_improvement
FROM (SELECT DISTINCT patient_id FROM patients)
LEFT JOIN bookings USING (patient_id)
LEFT JOIN accounts USING (patient_id)
LEFT JOIN {{patient_ratings}} USING (patient_id)
