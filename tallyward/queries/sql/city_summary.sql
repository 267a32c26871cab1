SELECT city, count(patient_id) AS appointments, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(revenue), 0) / nullif(appointments, 0) AS revenue_per_appointment
FROM clinic_data
WHERE city IS NOT NULL
GROUP BY 1
