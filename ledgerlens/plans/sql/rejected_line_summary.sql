SELECT source_file, CAST(count(*) AS BIGINT) AS rejected_rows,
       CAST(count(*) FILTER (WHERE missing_date) AS BIGINT) AS missing_date,
       CAST(count(*) FILTER (WHERE missing_customer) AS BIGINT) AS missing_customer,
       CAST(count(*) FILTER (WHERE missing_description) AS BIGINT) AS missing_description,
       CAST(count(*) FILTER (WHERE bad_price) AS BIGINT) AS bad_price,
       CAST(count(*) FILTER (WHERE zero_quantity) AS BIGINT) AS zero_quantity
FROM (SELECT source_file,
             invoice_ts IS NULL AS missing_date, customer_id IS NULL AS missing_customer,
             description IS NULL AS missing_description, coalesce(unit_price <= 0, true) AS bad_price,
             coalesce(quantity = 0, false) AS zero_quantity
      FROM typed_lines)
WHERE missing_date OR missing_customer OR missing_description OR bad_price OR zero_quantity
GROUP BY source_file
