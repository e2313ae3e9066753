SELECT 'product_feed' AS table_name, 'price' AS rule, delivery_id AS row_key
FROM product_feed WHERE price < 0
UNION
SELECT 'product_feed', 'stock_quantity', delivery_id FROM product_feed WHERE stock_quantity < 0
UNION
SELECT 'sales_feed', 'quantity_sold', delivery_id FROM sales_feed WHERE quantity_sold <= 0
UNION
SELECT 'sales_feed', 'unit_price_at_sale', delivery_id FROM sales_feed WHERE unit_price_at_sale < 0
