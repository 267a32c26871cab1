SELECT clinician_id, clinician_name, specialization, count(*) AS total_sessions,
    sum(final_amount)::DECIMAL(20, 2) AS total_revenue_generated
FROM appointments JOIN clinicians USING (clinician_id) JOIN billing USING (appointment_id)
WHERE appointment_status = 'Completed'
GROUP BY ALL
