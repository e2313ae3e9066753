-- with mart/mart_rebuild
-- with summaries/store_category_inventory
-- with summaries/monthly_store_sales
-- with summaries/monthly_store_category_sales
-- with catalog/store_inventory_value
-- with staging/pending_imports
-- with catalog/store_price_rank
-- with catalog/category_price_neighbors
-- with catalog/product_entry_order
-- with catalog/inventory_moving_average
-- with catalog/cumulative_inventory_value
-- with catalog/large_store_products
-- with catalog/above_category_average
-- with staging/clean_imports
-- with catalog/inventory_rollup
-- with sales/monthly_category_sales
-- with sales/top_products
-- with sales/month_summary
-- with sales/store_monthly_growth
-- with sales/category_average_price
-- with sales/weekday_sales
-- with sales/price_versus_volume
-- with baskets/basket_pairs
-- with sales/revenue_forecast
-- with sales/store_cumulative_revenue
SELECT table_name AS output_name, 'mart' AS kind, row_count FROM mart_rebuild
UNION ALL SELECT 'store_category_inventory', 'summary', count(*) FROM store_category_inventory
UNION ALL SELECT 'monthly_store_sales', 'summary', count(*) FROM monthly_store_sales
UNION ALL
SELECT 'monthly_store_category_sales', 'summary', count(*) FROM monthly_store_category_sales
UNION ALL SELECT 'store_inventory_value', 'report', count(*) FROM store_inventory_value
UNION ALL SELECT 'pending_imports', 'report', count(*) FROM pending_imports
UNION ALL SELECT 'store_price_rank', 'report', count(*) FROM store_price_rank
UNION ALL SELECT 'category_price_neighbors', 'report', count(*) FROM category_price_neighbors
UNION ALL SELECT 'product_entry_order', 'report', count(*) FROM product_entry_order
UNION ALL SELECT 'inventory_moving_average', 'report', count(*) FROM inventory_moving_average
UNION ALL SELECT 'cumulative_inventory_value', 'report', count(*) FROM cumulative_inventory_value
UNION ALL SELECT 'large_store_products', 'report', count(*) FROM large_store_products
UNION ALL SELECT 'above_category_average', 'report', count(*) FROM above_category_average
UNION ALL SELECT 'clean_imports', 'report', count(*) FROM clean_imports
UNION ALL SELECT 'inventory_rollup', 'report', count(*) FROM inventory_rollup
UNION ALL SELECT 'monthly_category_sales', 'report', count(*) FROM monthly_category_sales
UNION ALL SELECT 'top_products', 'report', count(*) FROM top_products
UNION ALL SELECT 'month_summary', 'report', count(*) FROM month_summary
UNION ALL SELECT 'store_monthly_growth', 'report', count(*) FROM store_monthly_growth
UNION ALL SELECT 'category_average_price', 'report', count(*) FROM category_average_price
UNION ALL SELECT 'weekday_sales', 'report', count(*) FROM weekday_sales
UNION ALL SELECT 'price_versus_volume', 'report', count(*) FROM price_versus_volume
UNION ALL SELECT 'basket_pairs', 'report', count(*) FROM basket_pairs
UNION ALL SELECT 'revenue_forecast', 'report', count(*) FROM revenue_forecast
UNION ALL SELECT 'store_cumulative_revenue', 'report', count(*) FROM store_cumulative_revenue
