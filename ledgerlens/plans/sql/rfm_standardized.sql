SELECT customer_id,
       (ln(1 + recency) - avg(ln(1 + recency)) OVER ()) / coalesce(nullif(stddev_pop(ln(1 + recency)) OVER (), 0), 1) AS recency_z,
       (ln(1 + frequency) - avg(ln(1 + frequency)) OVER ()) / coalesce(nullif(stddev_pop(ln(1 + frequency)) OVER (), 0), 1) AS frequency_z,
       (ln(1 + monetary) - avg(ln(1 + monetary)) OVER ()) / coalesce(nullif(stddev_pop(ln(1 + monetary)) OVER (), 0), 1) AS monetary_z
FROM rfm_features
