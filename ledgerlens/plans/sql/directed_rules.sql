SELECT r.antecedent_code, coalesce(na.description, r.antecedent_code) AS antecedent,
       r.consequent_code, coalesce(nc.description, r.consequent_code) AS consequent,
       r.pair_orders, r.support, r.confidence, r.lift, r.strong
FROM (SELECT CASE WHEN confidence_ab >= confidence_ba THEN item_a ELSE item_b END AS antecedent_code,
             CASE WHEN confidence_ab >= confidence_ba THEN item_b ELSE item_a END AS consequent_code,
             pair_orders, support,
             greatest(confidence_ab, confidence_ba) AS confidence, lift,
             pair_orders::HUGEINT * total_baskets * 10 > count_a::HUGEINT * count_b * 12 AS strong
      FROM pair_stats) r
LEFT JOIN product_names na ON na.stock_code = r.antecedent_code
LEFT JOIN product_names nc ON nc.stock_code = r.consequent_code
