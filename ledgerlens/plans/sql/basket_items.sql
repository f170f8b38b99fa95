SELECT DISTINCT v.invoice_no, v.stock_code AS item
FROM valid_lines v JOIN eligible_baskets b USING (invoice_no)
WHERE NOT v.is_cancelled AND v.stock_code IS NOT NULL
