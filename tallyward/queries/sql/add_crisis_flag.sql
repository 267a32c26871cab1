SELECT *, regexp_matches(lower(appointment_type), 'crisis|emergency') IS TRUE AS is_crisis
FROM clinic_raw
