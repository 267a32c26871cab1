SELECT appointments.*,
    amount, discount, final_amount, payment_status, payment_mode,
    strftime(appointment_date, '%Y-%m') AS month, year(appointment_date)::INT AS year,
    coalesce(final_amount, 0)::DECIMAL(10, 2) AS revenue
FROM appointments LEFT JOIN billing USING (appointment_id)
