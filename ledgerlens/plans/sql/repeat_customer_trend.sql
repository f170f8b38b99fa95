-- Buying customers per order month and the share who first bought earlier.
SELECT order_month AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT CASE WHEN period > 0 THEN customer_id END) AS BIGINT) AS returning_customers,
       count(DISTINCT CASE WHEN period > 0 THEN customer_id END) / count(DISTINCT customer_id) AS returning_share
FROM cohort_assignments
GROUP BY 1
