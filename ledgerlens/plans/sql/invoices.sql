-- One row per sales invoice.
SELECT invoice_no,
       arg_min(customer_id, (invoice_ts, customer_id)) AS customer_id,
       arg_min(country, (invoice_ts, country)) AS country,
       min(invoice_ts) AS invoice_ts,
       CAST(coalesce(sum(CAST(line_value AS DECIMAL(38, 10))), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS items
FROM valid_lines
WHERE NOT is_cancelled
GROUP BY invoice_no
