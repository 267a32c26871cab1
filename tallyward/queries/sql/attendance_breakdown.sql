SELECT label AS attended, appointment_count, share, total_rows
FROM {{appointment_mix}}
WHERE dimension = 'attended'
