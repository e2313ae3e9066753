WITH links AS (
    SELECT 'products' AS table_name, id AS row_key, store_id, category_id FROM products
    UNION ALL BY NAME
    SELECT 'product_feed' AS table_name, delivery_id AS row_key, store_id, category_id
    FROM product_feed
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, id AS row_key, parent_id FROM categories
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, id AS row_key, product_id FROM inventory
    UNION ALL BY NAME
    SELECT 'sales_transactions' AS table_name, id AS row_key, product_id, customer_id
    FROM sales_transactions
    UNION ALL BY NAME
    SELECT 'sales_feed' AS table_name, delivery_id AS row_key, product_id, customer_id
    FROM sales_feed
), targets AS (
    SELECT 'store_id' AS rule, id AS target FROM stores
    UNION ALL SELECT unnest(['category_id', 'parent_id']), id FROM categories
    UNION ALL SELECT 'product_id', id FROM products
    UNION ALL SELECT 'customer_id', customer_id FROM customer_accounts
)
SELECT DISTINCT table_name, rule, row_key
FROM (UNPIVOT links ON COLUMNS('_id$') INTO NAME rule VALUE target)
ANTI JOIN targets USING (rule, target)
