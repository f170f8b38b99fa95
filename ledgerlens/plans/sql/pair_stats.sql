SELECT p.item_a, p.item_b, p.pair_orders, ca.baskets AS count_a, cb.baskets AS count_b,
       p.pair_orders / ca.total_baskets::DOUBLE AS support,
       p.pair_orders / ca.baskets::DOUBLE AS confidence_ab,
       p.pair_orders / cb.baskets::DOUBLE AS confidence_ba,
       p.pair_orders::DOUBLE * ca.total_baskets / (ca.baskets::DOUBLE * cb.baskets) AS lift,
       ca.total_baskets
FROM basket_pair_counts p
JOIN basket_item_counts ca ON ca.item = p.item_a
JOIN basket_item_counts cb ON cb.item = p.item_b
