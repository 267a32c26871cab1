SELECT unnest([1, 2, 3, 4]) AS step_order,
    unnest(['Total Billed', 'Pending', 'Waived', 'Net Collected']) AS step_name,
    unnest(['relative', 'relative', 'relative', 'total']) AS measure,
    unnest([
        coalesce(sum(session_fee), 0),
        0 - coalesce(sum(session_fee) FILTER (payment_status = 'Pending'), 0),
        0 - coalesce(sum(session_fee) FILTER (payment_status = 'Waived'), 0),
        coalesce(sum(session_fee) FILTER (payment_status = 'Paid'), 0)
    ]) AS amount
FROM clinic_data
