-- Both extracts with repeats removed per extract (raw values, nulls equal;
-- the earliest loaded copy is kept),
-- coerced to types; bad text becomes null and the invoice number is stripped.
SELECT coalesce(regexp_replace(invoice_no, '^\s+|\s+$', '', 'g'), 'nan') AS invoice_no,
       stock_code,
       description,
       CAST(quantity AS BIGINT) AS quantity,
       CAST(invoice_date AS TIMESTAMP) AS invoice_ts,
       CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id,
       country,
       'legacy_lines' AS source_file
FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
      FROM legacy_lines) AS l
UNION ALL
SELECT coalesce(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), 'nan') AS invoice_no,
       stock_code,
       description,
       CASE WHEN regexp_full_match(regexp_replace(quantity, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS invoice_ts,
       CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS unit_price,
       CASE WHEN regexp_full_match(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(CAST(trunc(TRY_CAST(regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 6))) AS BIGINT) AS VARCHAR)
            ELSE regexp_replace(customer_id, '^\s+|\s+$', '', 'g') END AS customer_id,
       country,
       source_file
FROM (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
             arg_min(source_file, (loaded_at, source_file)) AS source_file
      FROM invoice_lines
      GROUP BY ALL) AS c
