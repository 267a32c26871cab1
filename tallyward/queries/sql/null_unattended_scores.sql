SELECT * REPLACE (CASE WHEN attended IS NOT FALSE THEN satisfaction_score END AS satisfaction_score)
FROM clinic_raw
