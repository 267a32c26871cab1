SELECT *,
    CASE
        WHEN patient_age <= 25 THEN '18-25'
        WHEN patient_age <= 35 THEN '26-35'
        WHEN patient_age <= 45 THEN '36-45'
        WHEN patient_age <= 55 THEN '46-55'
        ELSE '56+'
    END AS age_group
FROM clinic_raw
