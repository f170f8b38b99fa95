-- Valid lines that are equal but for their country, with what their copies add.
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id,
       coalesce(min(country) FILTER (WHERE country <> 'Unknown'), 'Unknown') AS country,
       any_value(is_cancelled) AS is_cancelled,
       count(*) AS copies,
       (count(*) - 1) * abs(quantity) AS surplus_units,
       (count(*) - 1) * any_value(line_value) AS surplus_value
FROM valid_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id
HAVING count(*) > 1
