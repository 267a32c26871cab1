SELECT dimension, label, count(*) AS appointment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share,
    (SELECT count(*) FROM clinic_data) AS total_rows
FROM (
    UNPIVOT (
        SELECT ['No', 'Yes'][attended::INT + 1] AS attended,
            appointment_type, age_group, patient_gender, referral_source
        FROM clinic_data
    ) ON COLUMNS(*) INTO NAME dimension VALUE label
)
GROUP BY 1, 2
