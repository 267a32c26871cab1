WITH figures AS (
    SELECT department, count(*) AS n, coalesce(sum(session_fee), 0) AS billed,
        1000 * count(*) FILTER (attended) / nullif(count(attended), 0) AS attended_per_mille,
        [
            trunc(coalesce(amount, 0))::BIGINT FOR amount IN [
                sum(revenue),
                -sum(session_fee) FILTER (payment_status IN ('Pending', 'Waived')),
                avg(session_fee)
            ]
        ] AS amounts
    FROM clinic_data
    WHERE department IS NOT NULL
    GROUP BY 1
), printed AS (
    SELECT *, [
        '₹' || if(amount < 0, '-', '') || if(
            abs(amount) < 1000,
            abs(amount)::VARCHAR,
            reverse((abs(amount) // 1000)::VARCHAR).regexp_extract_all('\d\d?').array_to_string(',')
                .reverse()
                || printf(',%03d', abs(amount) % 1000)
        )
        FOR amount IN amounts
    ] AS rupees
    FROM figures
)
SELECT department, format('{:,}', n) AS appointments_text,
    rupees[1] AS revenue_text, rupees[2] AS leakage_text, rupees[3] AS avg_fee_text,
    format('INR {:,.2f}', round_even(billed * 100, 0) / 100) AS billed_text,
    format('{:.1f}%', round_even(attended_per_mille, 0) / 10) AS attendance_text
FROM printed
