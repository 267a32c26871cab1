SELECT department AS department_name, count(patient_id) AS total_appointments,
    sum(revenue) AS total_revenue
FROM clinic_data
WHERE year = 2024
GROUP BY ALL
