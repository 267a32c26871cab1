SELECT department,
    coalesce(sum(session_fee) FILTER (payment_status = 'Pending'), 0) AS total_pending_inr,
    coalesce(sum(session_fee) FILTER (payment_status = 'Waived'), 0) AS total_waived_inr,
    total_pending_inr + total_waived_inr AS total_leakage_inr
FROM clinic_data
GROUP BY 1
