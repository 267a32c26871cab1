SELECT label AS appointment_type, appointment_count, share
FROM {{appointment_mix}}
WHERE dimension = 'appointment_type'
