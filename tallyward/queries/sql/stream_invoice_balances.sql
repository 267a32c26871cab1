SELECT patient_id, count(*) AS pending_invoices,
    coalesce(sum(final_amount), 0)::DECIMAL(20, 2) AS pending_amount,
    min(invoice_date) AS oldest_invoice_date
FROM {{merge_billing_updates}}
WHERE payment_status = 'Pending' AND patient_id IS NOT NULL
GROUP BY 1
