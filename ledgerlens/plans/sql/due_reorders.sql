-- Products whose usual gap between a customer's purchase days has passed, but not the longest.
WITH days AS (
  SELECT customer_id, stock_code, CAST(invoice_ts AS DATE) AS day, sum(quantity) AS units
  FROM valid_lines
  WHERE NOT is_cancelled AND quantity IS NOT NULL AND regexp_matches(stock_code, '^[0-9]')
  GROUP BY ALL),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap FROM days),
rhythm AS (
  SELECT customer_id, stock_code, count(*) AS purchase_days, max(day) AS last_purchase,
         (SELECT CAST(max(invoice_ts) AS DATE) FROM valid_lines WHERE NOT is_cancelled) - max(day) AS days_since,
         median(gap) AS usual_gap, max(gap) AS longest_gap, median(units) AS usual_units
  FROM gaps GROUP BY customer_id, stock_code)
SELECT customer_id, stock_code, description, purchase_days, last_purchase, days_since, usual_gap, usual_units
FROM rhythm LEFT JOIN product_names USING (stock_code)
WHERE purchase_days > 3 AND days_since BETWEEN usual_gap AND longest_gap
