WITH priced AS (WITH clinic_raw AS (FROM dated_rows) FROM {{impute_negative_fees}}),
repaired AS (
    SELECT DISTINCT priced.* REPLACE (
        coalesce(therapist_name, donor_name) AS therapist_name,
        CASE WHEN attended IS NOT FALSE THEN satisfaction_score END AS satisfaction_score
    )
    FROM priced LEFT JOIN donor_names ON priced.therapist_id = donor_names.therapist_id
    WHERE patient_age IS NULL OR patient_age BETWEEN 5 AND 100
)
SELECT *,
    monthname(appointment_date) AS month,
    month(appointment_date)::INT AS month_num,
    year(appointment_date)::INT AS year,
    'Q' || quarter(appointment_date) AS quarter,
    CASE
        WHEN patient_age <= 25 THEN '18-25'
        WHEN patient_age <= 35 THEN '26-35'
        WHEN patient_age <= 45 THEN '36-45'
        WHEN patient_age <= 55 THEN '46-55'
        ELSE '56+'
    END AS age_group,
    if(payment_status = 'Paid', session_fee, 0) AS revenue,
    isodow(appointment_date) >= 6 AS is_weekend
FROM repaired
