-- with summaries/store_category_inventory
-- with summaries/monthly_store_sales
-- with summaries/monthly_store_category_sales
SELECT 'store_category_inventory' AS table_name, count(*) AS row_count FROM store_category_inventory
UNION ALL SELECT 'monthly_store_sales', count(*) FROM monthly_store_sales
UNION ALL SELECT 'monthly_store_category_sales', count(*) FROM monthly_store_category_sales
