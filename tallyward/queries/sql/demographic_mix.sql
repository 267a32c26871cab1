SELECT * EXCLUDE (total_rows)
FROM {{appointment_mix}}
WHERE dimension IN ('age_group', 'patient_gender')
