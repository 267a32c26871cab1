SELECT 'unbilled' AS issue, appointment_id, NULL::VARCHAR AS invoice_id
FROM appointments ANTI JOIN billing USING (appointment_id)
WHERE appointment_status = 'Completed'
UNION
SELECT 'unknown_appointment', appointment_id, invoice_id
FROM billing ANTI JOIN appointments USING (appointment_id)
UNION
SELECT 'not_completed', appointment_id, invoice_id
FROM billing JOIN appointments USING (appointment_id)
WHERE appointment_status IS DISTINCT FROM 'Completed'
UNION
SELECT 'billed_twice', appointment_id, invoice_id
FROM billing
WHERE appointment_id IN (
    SELECT appointment_id FROM billing GROUP BY 1 HAVING count(DISTINCT invoice_id) > 1
)
UNION
SELECT 'patient_mismatch', appointment_id, invoice_id
FROM billing JOIN appointments USING (appointment_id)
WHERE billing.patient_id <> appointments.patient_id
UNION
SELECT 'amount_mismatch', appointment_id, invoice_id
FROM billing
WHERE amount IS NULL OR final_amount IS NULL OR final_amount <> amount - coalesce(discount, 0)
