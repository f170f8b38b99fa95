-- Every input row of both extracts, typed, with its extract file.
SELECT invoice_no, stock_code, description, CAST(quantity AS BIGINT) AS quantity,
       CAST(invoice_date AS TIMESTAMP) AS invoice_ts, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, country,
       'legacy_lines' AS source_file, CAST(NULL AS TIMESTAMP) AS loaded_at
FROM legacy_lines
UNION ALL
SELECT invoice, stock_code, description,
       CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS BIGINT) END,
       CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(invoice_date AS TIMESTAMP) END,
       CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(price) AS DOUBLE) END,
       CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(CAST(trunc(TRY_CAST(trim(customer_id) AS DECIMAL(38, 6))) AS BIGINT) AS VARCHAR)
            ELSE trim(customer_id) END,
       country, source_file, loaded_at
FROM invoice_lines
