SELECT year_month AS month, CAST(count(DISTINCT invoice_no) AS BIGINT) AS cancelled_invoices,
       CAST(coalesce(sum(abs(quantity)), 0) AS BIGINT) AS cancelled_units,
       CAST(coalesce(sum(CAST(line_value AS DECIMAL(38, 10))), 0) AS DOUBLE) AS cancelled_value
FROM valid_lines WHERE is_cancelled GROUP BY year_month
