SELECT DISTINCT therapist_id, therapist_name FROM clinic_data
