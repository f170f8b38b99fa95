SELECT r.antecedent_code, coalesce(na.description, r.antecedent_code) AS antecedent,
       r.consequent_code, coalesce(nc.description, r.consequent_code) AS consequent,
       r.pair_orders, r.support, r.confidence, r.lift
FROM (SELECT item_a AS antecedent_code, item_b AS consequent_code, pair_orders, support, confidence_ab AS confidence, lift
      FROM pair_stats WHERE pair_orders::HUGEINT * total_baskets * 10 > count_a::HUGEINT * count_b * 12
      UNION ALL
      SELECT item_b, item_a, pair_orders, support, confidence_ba, lift
      FROM pair_stats WHERE pair_orders::HUGEINT * total_baskets * 10 > count_a::HUGEINT * count_b * 12) r
LEFT JOIN product_names na ON na.stock_code = r.antecedent_code
LEFT JOIN product_names nc ON nc.stock_code = r.consequent_code
