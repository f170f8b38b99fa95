SELECT i.invoice_no, i.customer_id, strftime(f.first_ts, '%Y-%m') AS cohort, strftime(i.invoice_ts, '%Y-%m') AS order_month,
       CAST((year(i.invoice_ts) * 12 + month(i.invoice_ts)) - (year(f.first_ts) * 12 + month(f.first_ts)) AS INTEGER) AS period
FROM invoices i JOIN (SELECT customer_id, min(invoice_ts) AS first_ts FROM invoices GROUP BY 1) f USING (customer_id)
