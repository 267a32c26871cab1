SELECT grouping(department) = 1 AS is_total, coalesce(department, 'Grand Total') AS department,
    coalesce(sum(session_fee) FILTER (payment_status = 'Paid'), 0) AS paid,
    coalesce(sum(session_fee) FILTER (payment_status = 'Pending'), 0) AS pending,
    coalesce(sum(session_fee) FILTER (payment_status = 'Waived'), 0) AS waived,
    coalesce(sum(session_fee) FILTER (payment_status NOT IN ('Paid', 'Pending', 'Waived')), 0)
        AS other_statuses,
    paid + pending + waived + other_statuses AS grand_total,
    paid + pending + waived AS total_billed,
    if(total_billed = 0, 0, 100 * paid / total_billed) AS collection_rate_pct,
    pending + waived AS leakage
FROM clinic_data
WHERE department IS NOT NULL AND payment_status IS NOT NULL
GROUP BY ROLLUP (department)
