SELECT payment_status, coalesce(sum(session_fee), 0) AS total_fees,
    total_fees / nullif(sum(sum(session_fee)) OVER (), 0) AS share
FROM clinic_data
WHERE payment_status IS NOT NULL
GROUP BY 1
