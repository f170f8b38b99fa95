SELECT invoice_no, customer_id, prior_orders, prior_cancel_count,
       CASE WHEN prior_orders > 0 THEN prior_cancel_count::DOUBLE / prior_orders ELSE 0.0 END AS prior_cancel_rate,
       prior_spend,
       least(greatest(coalesce(epoch(invoice_ts - prev_ts) / 86400.0, 365.0), 0.0), 730.0) AS days_since_last
FROM (SELECT invoice_no, customer_id, invoice_ts,
             CAST(row_number() OVER w - 1 AS BIGINT) AS prior_orders,
             CAST(coalesce(sum(is_cancelled) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS prior_cancel_count,
             coalesce(sum(CASE WHEN is_cancelled = 0 THEN order_value ELSE 0.0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS prior_spend,
             lag(invoice_ts) OVER w AS prev_ts
      FROM order_events
      WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no))
