SELECT patient_id, appointment_date, therapist_id, appointment_type, session_fee,
    median(session_fee) OVER (PARTITION BY appointment_type) AS median_fee
FROM clinic_raw
WHERE appointment_type IS NOT NULL AND session_fee >= 0 AND NOT isnan(session_fee)
QUALIFY median_fee > 0 AND session_fee > 5 * median_fee
