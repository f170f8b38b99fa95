-- Sorted distinct codes per sales invoice, 2 to 100 items.
SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS items, CAST(count(DISTINCT stock_code) AS INTEGER) AS n_items
FROM valid_lines
WHERE NOT is_cancelled AND stock_code IS NOT NULL
GROUP BY invoice_no
HAVING count(DISTINCT stock_code) BETWEEN 2 AND 100
