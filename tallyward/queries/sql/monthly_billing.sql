SELECT strftime(invoice_date, '%Y-%m') AS month,
    sum(final_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS total_invoices
FROM billing
GROUP BY 1
