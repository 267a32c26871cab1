WITH padding AS (SELECT '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$')
SELECT * REPLACE (
    appointment_date::VARCHAR AS appointment_date,
    ['No', 'Yes'][attended::INT + 1] AS attended,
    ['No', 'Yes'][date_fixed_flag::INT + 1] AS date_fixed_flag,
    ['No', 'Yes'][is_weekend::INT + 1] AS is_weekend,
    nullif(regexp_replace(patient_id, (FROM padding), '', 'g'), '') AS patient_id,
    nullif(regexp_replace(therapist_name, (FROM padding), '', 'g'), '') AS therapist_name,
    nullif(regexp_replace(therapist_id, (FROM padding), '', 'g'), '') AS therapist_id,
    nullif(regexp_replace(department, (FROM padding), '', 'g'), '') AS department,
    nullif(regexp_replace(appointment_type, (FROM padding), '', 'g'), '') AS appointment_type,
    nullif(regexp_replace(patient_gender, (FROM padding), '', 'g'), '') AS patient_gender,
    nullif(regexp_replace(city, (FROM padding), '', 'g'), '') AS city,
    nullif(regexp_replace(payment_status, (FROM padding), '', 'g'), '') AS payment_status,
    nullif(regexp_replace(referral_source, (FROM padding), '', 'g'), '') AS referral_source
)
FROM clinic_data
