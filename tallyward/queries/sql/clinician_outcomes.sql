WITH panels AS (
    SELECT patient_id, clinician_id
    FROM (SELECT DISTINCT * FROM appointments) JOIN clinicians USING (clinician_id)
    WHERE appointment_status = 'Completed' AND patient_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, clinician_id) = 1
)
SELECT clinician_id, clinician_name, specialization,
    count(patient_id) AS panel_patients, count(satisfaction) AS rated_patients,
    avg(satisfaction) AS avg_satisfaction, avg(improvement) AS avg_improvement
FROM clinicians
LEFT JOIN panels USING (clinician_id)
LEFT JOIN {{patient_ratings}} USING (patient_id)
GROUP BY ALL
