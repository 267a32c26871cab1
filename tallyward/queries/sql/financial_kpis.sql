SELECT coalesce(sum(revenue), 0) AS revenue_collected,
    coalesce(sum(session_fee) FILTER (payment_status IN ('Pending', 'Waived')), 0) AS leakage,
    coalesce(sum(session_fee), 0) AS total_billed,
    if(total_billed > 0, 100 * revenue_collected / total_billed, 0) AS collection_rate_pct,
    avg(session_fee) AS avg_session_fee
FROM clinic_data
