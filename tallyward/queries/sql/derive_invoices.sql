WITH rates(session_type, rate) AS (
    VALUES ('Therapy', 150), ('Diagnosis', 250), ('Follow-up', 100), ('Consultation', 120)
)
SELECT DISTINCT 'INV-' || appointment_id AS invoice_id, appointment_id, patient_id,
    appointment_date AS invoice_date,
    (rate + coalesce(adjustment, 0))::DECIMAL(10, 2) AS amount,
    if(amount > 150, coalesce(offered_discount, 0), 0)::DECIMAL(10, 2) AS discount,
    (amount - discount)::DECIMAL(10, 2) AS final_amount
FROM appointments JOIN rates USING (session_type) LEFT JOIN fee_adjustments USING (appointment_id)
WHERE appointment_status = 'Completed'
