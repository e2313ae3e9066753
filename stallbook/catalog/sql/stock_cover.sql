WITH counted AS (
    SELECT product_id, last(quantity ORDER BY last_updated NULLS LAST, id) AS counted_stock
    FROM inventory GROUP BY ALL
), sold AS (
    SELECT product_id, sum(quantity_sold)::BIGINT AS units
    FROM sales_transactions WHERE sale_date BETWEEN '2026-08-01' AND '2026-08-31' GROUP BY ALL
)
SELECT id AS product_id, store_id, counted_stock,
       counted_stock::BIGINT - stock_quantity AS stock_gap, coalesce(units, 0) AS units_sold,
       31 * counted_stock::BIGINT / nullif(units, 0) AS days_of_cover
FROM products
LEFT JOIN counted ON counted.product_id = id
LEFT JOIN sold ON sold.product_id = id
WHERE status = 'active'
