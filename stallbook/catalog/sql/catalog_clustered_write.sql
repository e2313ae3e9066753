SELECT layout, lookup_id, count(*) AS row_count, sum(measure) AS total
FROM (
    SELECT 'products_by_store' AS layout, store_id AS lookup_id, price AS measure FROM products
    UNION ALL SELECT 'products_by_category', category_id, price FROM products
    UNION ALL SELECT 'inventory_by_product', product_id, quantity FROM inventory
)
GROUP BY ALL
