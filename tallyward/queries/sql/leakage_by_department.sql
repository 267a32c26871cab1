SELECT department, coalesce(sum(session_fee), 0) AS leakage
FROM clinic_data
WHERE department IS NOT NULL AND payment_status IN ('Pending', 'Waived')
GROUP BY 1
