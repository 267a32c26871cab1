SELECT referral_source, if(attended, 'Attended', 'Not Attended') AS outcome,
    count(*) AS appointment_count
FROM clinic_data
WHERE referral_source IS NOT NULL AND attended IS NOT NULL
GROUP BY ALL
