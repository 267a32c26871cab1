SELECT *,
    pending_amount::DOUBLE / nullif(sum(pending_amount) OVER (PARTITION BY payment_mode), 0)::DOUBLE
        AS share_of_mode
FROM (
    SELECT payment_mode,
        CASE
            WHEN days IS NULL THEN 'Undated'
            WHEN days > 90 THEN '91+'
            WHEN days > 60 THEN '61-90'
            WHEN days > 30 THEN '31-60'
            ELSE '0-30'
        END AS age_bucket,
        count(*) AS invoices, coalesce(sum(final_amount), 0)::DECIMAL(20, 2) AS pending_amount
    FROM (SELECT DISTINCT *, DATE '2024-12-31' - invoice_date AS days FROM billing)
    WHERE payment_status = 'Pending'
    GROUP BY ALL
)
