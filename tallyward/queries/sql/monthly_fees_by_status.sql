SELECT month_num, month[1:3] AS month_abbr, payment_status,
    coalesce(sum(session_fee), 0) AS total_fees
FROM clinic_data
WHERE payment_status IS NOT NULL
GROUP BY ALL
