SELECT item, CAST(count(*) AS BIGINT) AS baskets,
       CAST((SELECT count(*) FROM eligible_baskets) AS BIGINT) AS total_baskets
FROM basket_items
GROUP BY item
