SELECT DISTINCT * FROM billing ANTI JOIN billing_updates USING (invoice_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_void)
FROM (
    FROM billing_updates
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC, update_id DESC) = 1
)
WHERE NOT is_void
