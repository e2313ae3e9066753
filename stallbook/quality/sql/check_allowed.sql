SELECT 'product_feed' AS table_name, 'status' AS rule, delivery_id AS row_key
FROM product_feed WHERE status NOT IN ('active', 'inactive', 'out_of_stock')
UNION
SELECT 'products', 'status', id
FROM products WHERE status NOT IN ('active', 'inactive', 'out_of_stock')
UNION
SELECT 'staging_raw_imports', 'status', id
FROM staging_raw_imports WHERE status NOT IN ('pending', 'processing', 'success', 'failed')
