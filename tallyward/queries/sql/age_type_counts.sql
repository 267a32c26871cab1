SELECT age_group, appointment_type, count(*) AS appointment_count
FROM clinic_data
WHERE appointment_type IS NOT NULL
GROUP BY ALL
