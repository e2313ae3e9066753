WITH screened AS (
    SELECT 'stores' AS table_name, id,
           name IS NULL OR length(name) > 255 OR length(phone) > 20 AS broken
    FROM stores
    UNION ALL
    SELECT 'categories', id,
           name IS NULL OR length(name) > 100
           OR parent_id IS NOT NULL AND (parent_id IN (SELECT id FROM categories)) IS NOT TRUE
    FROM categories
    UNION ALL
    SELECT 'products', id,
           name IS NULL OR length(name) > 255 OR length(sku) > 50
           OR (price >= 0) IS NOT TRUE OR stock_quantity < 0
           OR status NOT IN ('active', 'inactive', 'out_of_stock')
           OR count(sku) OVER (PARTITION BY sku) > 1
           OR (store_id IN (SELECT id FROM stores)) IS NOT TRUE
           OR category_id IS NOT NULL AND (category_id IN (SELECT id FROM categories)) IS NOT TRUE
    FROM products
    UNION ALL
    SELECT 'inventory', id,
           (quantity >= 0) IS NOT TRUE OR length(warehouse_location) > 100
           OR (product_id IN (SELECT id FROM products)) IS NOT TRUE
    FROM inventory
    UNION ALL
    SELECT 'staging_raw_imports', id,
           raw_data IS NULL OR length(source_system) > 50
           OR status NOT IN ('pending', 'processing', 'success', 'failed')
    FROM staging_raw_imports
    UNION ALL
    SELECT 'sales_transactions', id,
           sale_date IS NULL OR (quantity_sold > 0 AND unit_price_at_sale >= 0) IS NOT TRUE
           OR (product_id IN (SELECT id FROM products)) IS NOT TRUE
    FROM sales_transactions
), keyed AS (
    SELECT table_name, broken OR count(id) OVER (PARTITION BY table_name, id) <> 1 AS broken
    FROM screened
), counted AS (
    SELECT loaded.table_name, count(keyed.table_name) AS rows_read,
           count(*) FILTER (broken) AS rows_broken
    FROM unnest([
        'stores', 'categories', 'products', 'inventory', 'staging_raw_imports', 'sales_transactions'
    ]) AS loaded(table_name)
    LEFT JOIN keyed ON keyed.table_name = loaded.table_name
    GROUP BY ALL
)
SELECT *, if(sum(rows_broken) OVER () = 0, rows_read, 0) AS rows_stored FROM counted
