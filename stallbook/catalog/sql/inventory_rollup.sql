-- with catalog/active_stock
SELECT (grouping(stock.store_name) + grouping(stock.category_name))::INT AS grouping_level,
       coalesce(stock.store_name, 'All stores') AS store_name,
       coalesce(stock.category_name, 'All categories') AS category_name,
       count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS total_stock_quantity, sum(worth) AS total_inventory_value
FROM active_stock AS stock
WHERE stock.category_name IS NOT NULL
GROUP BY ROLLUP (stock.store_name, stock.category_name)
ORDER BY stock.store_name NULLS LAST, stock.category_name NULLS LAST
