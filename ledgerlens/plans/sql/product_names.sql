-- First-seen description per stock code of sales lines.
SELECT stock_code, arg_min(description, (invoice_ts, description)) AS description
FROM valid_lines
WHERE NOT is_cancelled AND stock_code IS NOT NULL
GROUP BY stock_code
