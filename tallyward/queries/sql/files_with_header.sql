SELECT file_name
FROM clinic_csv_lines
WHERE line_no = 1
    AND line_text = 'patient_id,appointment_date,therapist_name,therapist_id,department,'
        || 'appointment_type,patient_age,patient_gender,city,session_duration_mins,attended,'
        || 'session_fee,payment_status,satisfaction_score,wait_time_days,referral_source'
