WITH days AS (
    SELECT patient_id, appointment_date,
        appointment_date - lag(appointment_date)
            OVER (PARTITION BY patient_id ORDER BY appointment_date) AS gap
    FROM (SELECT DISTINCT patient_id, appointment_date FROM clinic_data)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 90)
        OVER (PARTITION BY patient_id ORDER BY appointment_date) AS episode
    FROM days
), episodes AS (
    SELECT *, max(appointment_date) OVER (PARTITION BY patient_id, episode) AS last_date
        FROM numbered
)
SELECT patient_id, episode::INT AS episode_no, min(appointment_date) AS first_date, last_date,
    count(*) AS appointments, count(*) FILTER (attended) AS attended_count,
    count(DISTINCT therapist_id) AS therapists, coalesce(sum(revenue), 0) AS revenue,
    bool_or(attended) FILTER (appointment_date = last_date) IS FALSE AS ended_with_no_show
FROM clinic_data JOIN episodes USING (patient_id, appointment_date)
GROUP BY patient_id, episode, last_date
