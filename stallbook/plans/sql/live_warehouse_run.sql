-- with sales/added_sales
-- with catalog/products_insert
-- with catalog/category_subtrees
WITH gone AS (
    SELECT id FROM stores
    WHERE id IN (SELECT store_id FROM catalog_edits WHERE edit_kind = 'delete_store')
), listed AS (
    SELECT id, store_id, category_id, price, status FROM products
    UNION
    SELECT new.product_id, store_id, category_id, price, sent.status
    FROM products_insert AS new JOIN product_feed AS sent USING (delivery_id)
    WHERE outcome = 'inserted'
), delisted AS (
    SELECT id FROM listed WHERE store_id IN (FROM gone)
), p AS (
    SELECT 'before' AS stage, id AS product_id, store_id, category_id, price, status FROM products
    UNION ALL SELECT 'after', * FROM listed ANTI JOIN delisted USING (id)
), blocked AS (
    SELECT top_id FROM category_subtrees JOIN p ON category_id = member_id AND stage = 'after'
), pruned AS (
    SELECT member_id FROM category_subtrees ANTI JOIN blocked USING (top_id)
    WHERE top_id IN (SELECT category_id FROM catalog_edits WHERE edit_kind = 'delete_category')
), stages AS (
    SELECT unnest(['before', 'after']) AS stage
), s AS (
    SELECT stage, id AS store_id, name AS store_name FROM stages, stores
    WHERE stage = 'before' OR id NOT IN (FROM gone)
), c AS (
    SELECT stage, id AS category_id, name AS category_name FROM stages, categories
    WHERE stage = 'before' OR id NOT IN (FROM pruned)
), stock AS (
    FROM stages, inventory WHERE stage = 'before' OR product_id NOT IN (FROM delisted)
), sold AS (
    SELECT stage, product_id, date_trunc('month', sale_date) AS sale_month,
           unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount
    FROM stages, (FROM sales_transactions UNION ALL BY NAME FROM added_sales)
    WHERE if(stage = 'before', delivery_id IS NULL, product_id NOT IN (FROM delisted))
), placed AS (
    FROM p JOIN s USING (stage, store_id) JOIN c USING (stage, category_id)
), facts AS (
    FROM sold JOIN placed USING (stage, product_id) WHERE year(sale_month) = 2026
), stored AS (
    SELECT stage, 'sales_transactions' AS table_name, amount FROM sold
    UNION ALL SELECT stage, unnest(['stores', 'dim_store']), NULL FROM s
    UNION ALL SELECT stage, unnest(['categories', 'dim_category']), NULL FROM c
    UNION ALL SELECT stage, unnest(['products', 'dim_product']), price FROM p
    UNION ALL SELECT stage, 'inventory', quantity FROM stock
    UNION ALL SELECT stage, 'dim_time', NULL FROM stages, range(365)
    UNION ALL SELECT stage, 'fact_sales', amount FROM facts
    UNION ALL
    SELECT stage, 'store_category_inventory', sum(price::DECIMAL(38, 2) * quantity)
    FROM stock JOIN placed USING (stage, product_id)
    WHERE status = 'active' GROUP BY stage, store_id, category_id
    UNION ALL
    SELECT stage, 'monthly_store_sales', sum(amount)
    FROM sold JOIN p USING (stage, product_id) JOIN s USING (stage, store_id)
    GROUP BY stage, store_id, sale_month
    UNION ALL
    SELECT stage, 'monthly_store_category_sales', sum(amount)
    FROM facts GROUP BY stage, store_name, category_name, sale_month
), wanted AS (
    SELECT stage, unnest([
        'stores', 'categories', 'products', 'inventory', 'sales_transactions',
        'dim_time', 'dim_store', 'dim_category', 'dim_product', 'fact_sales',
        'store_category_inventory', 'monthly_store_sales', 'monthly_store_category_sales'
    ]) AS table_name
    FROM stages
)
SELECT stage, table_name, count(stored.stage) AS row_count, sum(amount) AS total
FROM wanted LEFT JOIN stored USING (stage, table_name)
GROUP BY stage, table_name
