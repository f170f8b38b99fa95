SELECT item_a, item_b, pair_orders, count_a, count_b, support, confidence_ab, confidence_ba, lift
FROM pair_stats
