WITH checked AS (
    SELECT *, CASE
        WHEN store_id IS NULL OR name IS NULL OR price IS NULL THEN 'missing'
        WHEN length(name) > 255 OR length(sku) > 50 OR price >= 10000000000000 THEN 'too_large'
        WHEN price < 0 OR stock_quantity < 0 THEN 'negative'
        WHEN status NOT IN ('active', 'inactive', 'out_of_stock') THEN 'bad_status'
        WHEN store_id NOT IN (SELECT id FROM stores)
             OR category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
            THEN 'orphan'
        WHEN sku IN (SELECT sku FROM products) THEN 'duplicate_sku'
    END AS flaw
    FROM (SELECT DISTINCT * FROM product_feed WHERE product_id IS NULL)
), screened AS (
    SELECT *, count(sku) OVER (PARTITION BY sku, flaw ORDER BY delivery_id) > 1 AS too_late,
           flaw IS NULL AND NOT too_late AS inserted
    FROM checked
), ids_in_use AS (
    SELECT id FROM products
    UNION ALL SELECT product_id FROM inventory
    UNION ALL SELECT product_id FROM sales_transactions
)
SELECT delivery_id, coalesce(flaw, if(too_late, 'duplicate_sku', 'inserted')) AS outcome,
       if(inserted, (SELECT greatest(max(id), 0) FROM ids_in_use)
                    + row_number() OVER (PARTITION BY inserted ORDER BY delivery_id), NULL)
           AS product_id,
       if(inserted, status, NULL) AS status,
       if(inserted, stock_quantity, NULL) AS stock_quantity,
       if(inserted, TIMESTAMP '2026-10-01', NULL) AS updated_at
FROM screened
