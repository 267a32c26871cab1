SELECT month_num AS appt_month_num, month AS month_name, count(patient_id) AS total_crisis_sessions
FROM clinic_data
WHERE appointment_type = 'Crisis Intervention'
GROUP BY ALL
