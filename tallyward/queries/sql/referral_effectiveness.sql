SELECT referral_source AS referral_channel, count(patient_id) AS total_referred,
    count(*) FILTER (attended) AS attended_sessions,
    round(10000 * attended_sessions / nullif(total_referred, 0)) / 100 AS attendance_rate_pct
FROM clinic_data
GROUP BY 1
