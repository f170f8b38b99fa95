SELECT a.item AS item_a, b.item AS item_b, CAST(count(*) AS BIGINT) AS pair_orders
FROM basket_items a JOIN basket_items b ON a.invoice_no = b.invoice_no AND a.item < b.item
GROUP BY 1, 2
HAVING count(*) >= 20
