SELECT 'inventory' AS table_name, min(id) AS first_id, count(*) AS entries
FROM inventory WHERE last_updated IS NOT NULL
GROUP BY product_id, quantity, warehouse_location, last_updated, note HAVING entries > 1
UNION ALL
SELECT 'sales_transactions', min(id), count(*) AS entries
FROM sales_transactions WHERE basket_id IS NOT NULL
GROUP BY product_id, sale_date, quantity_sold, unit_price_at_sale, basket_id, customer_id
HAVING entries > 1
