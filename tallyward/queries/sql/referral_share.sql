SELECT referral_source, count(patient_id) AS appointments,
    appointments / nullif(sum(count(patient_id)) OVER (), 0) AS share
FROM clinic_data
WHERE referral_source IS NOT NULL
GROUP BY 1
