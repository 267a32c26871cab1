SELECT DISTINCT appointment_id, patient_id, clinician_id, appointment_date,
    appointment_date + 7 AS due_date
FROM appointments AS a
WHERE appointment_status = 'Completed' AND appointment_date IS NOT NULL AND NOT EXISTS (
    FROM billing AS b
    WHERE b.appointment_id = a.appointment_id AND invoice_date - appointment_date BETWEEN 0 AND 7
)
