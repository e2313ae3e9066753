WITH held AS (
    SELECT 'transaction_id' AS rule, id::VARCHAR AS key_value, 'sale' AS holder
    FROM sales_transactions
    UNION
    SELECT 'transaction_id', transaction_id::VARCHAR, 'message ' || delivery_id FROM sales_feed
    UNION
    SELECT 'sku', sku, 'product ' || id FROM products
    UNION
    SELECT 'sku', sku, coalesce('product ' || product_id, 'message ' || delivery_id)
    FROM product_feed
)
SELECT rule, key_value, count(*) AS holders
FROM held WHERE key_value IS NOT NULL GROUP BY ALL HAVING holders > 1
