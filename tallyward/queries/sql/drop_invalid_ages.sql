SELECT * FROM clinic_raw WHERE patient_age IS NULL OR patient_age BETWEEN 5 AND 100
