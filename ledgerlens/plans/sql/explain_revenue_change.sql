-- Each month against the year before: customers, then products of those who stayed, then volume and price.
WITH sold AS (
  SELECT *, strftime(invoice_ts + INTERVAL 1 YEAR, '%Y-%m') AS next_year FROM valid_lines WHERE NOT is_cancelled AND quantity IS NOT NULL),
latest AS (SELECT max(invoice_ts) AS ts FROM sold),
sides AS (
  SELECT year_month AS month, customer_id, stock_code, line_value AS now, 0 AS before, quantity AS units, 0 AS units_before FROM sold
  UNION ALL
  SELECT next_year, customer_id, stock_code, 0, line_value, 0, quantity FROM sold, latest
  WHERE next_year <> strftime(ts, '%Y-%m') OR day(invoice_ts) <= day(ts)),
customers AS (
  SELECT month, customer_id, sum(now) AS now, sum(before) AS before, sum(units) > 0 AS buys, sum(units_before) > 0 AS bought
  FROM sides GROUP BY month, customer_id),
codes AS (
  SELECT month, stock_code, sum(s.now) AS now, sum(s.before) AS before, sum(units) AS units, sum(units_before) AS units_before
  FROM sides s JOIN customers c USING (month, customer_id) WHERE buys AND bought GROUP BY month, stock_code),
products AS (
  SELECT month,
         sum(now) FILTER (WHERE units_before = 0) AS added,
         -sum(before) FILTER (WHERE units = 0) AS dropped,
         sum((units - units_before) * before / units_before) FILTER (WHERE units > 0 AND units_before > 0) AS volume,
         sum((now / units - before / units_before) * units) FILTER (WHERE units > 0 AND units_before > 0) AS price
  FROM codes GROUP BY month)
SELECT month, round(sum(now), 4), round(sum(before), 4),
       round(coalesce(sum(now) FILTER (WHERE NOT bought), 0), 4),
       round(coalesce(-sum(before) FILTER (WHERE NOT buys), 0), 4),
       round(coalesce(any_value(added), 0), 4), round(coalesce(any_value(dropped), 0), 4),
       round(coalesce(any_value(volume), 0), 4), round(coalesce(any_value(price), 0), 4)
FROM customers LEFT JOIN products USING (month)
GROUP BY month HAVING bool_or(buys) AND bool_or(bought)
