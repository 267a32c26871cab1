SELECT * REPLACE (
    if(isnan(session_fee), NULL, session_fee) AS session_fee,
    if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score
)
FROM clinic_raw
