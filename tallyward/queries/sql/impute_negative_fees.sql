WITH fees AS (
    SELECT * REPLACE (
        if(isnan(session_fee), NULL, session_fee) AS session_fee,
        if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score
    )
    FROM clinic_raw
), medians AS (
    SELECT appointment_type, median(session_fee) AS fee
    FROM fees
    WHERE (session_fee < 0) IS NOT TRUE
    GROUP BY ALL
)
SELECT fees.* REPLACE (
    CASE
        WHEN (session_fee < 0) IS NOT TRUE THEN session_fee
        WHEN medians.appointment_type IS NULL THEN 0
        ELSE medians.fee
    END AS session_fee
)
FROM fees LEFT JOIN medians ON fees.appointment_type = medians.appointment_type
