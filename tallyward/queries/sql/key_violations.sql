SELECT 'patients' AS table_name, 'patient_id' AS column_name, 'primary' AS key_kind,
    count(*) AS bad_values, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM patients GROUP BY patient_id HAVING n > 1)
UNION ALL
SELECT 'clinicians' AS table_name, 'clinician_id' AS column_name, 'primary' AS key_kind,
    count(*) AS bad_values, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM clinicians GROUP BY clinician_id HAVING n > 1)
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS column_name, 'primary' AS key_kind,
    count(*) AS bad_values, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM appointments GROUP BY appointment_id HAVING n > 1)
UNION ALL
SELECT 'billing' AS table_name, 'invoice_id' AS column_name, 'primary' AS key_kind,
    count(*) AS bad_values, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (SELECT count(*) AS n FROM billing GROUP BY invoice_id HAVING n > 1)
UNION ALL
SELECT 'appointments', 'patient_id', 'foreign', count(DISTINCT patient_id), count(patient_id)
FROM appointments ANTI JOIN patients USING (patient_id)
UNION ALL
SELECT 'appointments', 'clinician_id', 'foreign', count(DISTINCT clinician_id), count(clinician_id)
FROM appointments ANTI JOIN clinicians USING (clinician_id)
UNION ALL
SELECT 'billing', 'appointment_id', 'foreign', count(DISTINCT appointment_id), count(appointment_id)
FROM billing ANTI JOIN appointments USING (appointment_id)
UNION ALL
SELECT 'billing', 'patient_id', 'foreign', count(DISTINCT patient_id), count(patient_id)
FROM billing ANTI JOIN patients USING (patient_id)
