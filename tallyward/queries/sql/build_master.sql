SELECT a.*, p.* EXCLUDE (patient_id), c.* EXCLUDE (clinician_id),
    amount, discount, final_amount, payment_status, payment_mode,
    strftime(appointment_date, '%Y-%m') AS month, year(appointment_date)::INT AS year,
    coalesce(final_amount, 0)::DECIMAL(10, 2) AS revenue
FROM appointments AS a
LEFT JOIN patients AS p ON a.patient_id = p.patient_id
LEFT JOIN clinicians AS c ON a.clinician_id = c.clinician_id
LEFT JOIN billing AS b ON a.appointment_id = b.appointment_id
