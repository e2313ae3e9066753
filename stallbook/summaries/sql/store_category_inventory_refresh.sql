-- with summaries/store_category_inventory
WITH sent AS (
    SELECT DISTINCT ON (product_id) product_id, price, status FROM product_feed
    WHERE price >= 0 AND price < 10000000000000 AND status IN ('active', 'inactive', 'out_of_stock')
    ORDER BY delivery_id DESC
), fresh AS (
    SELECT store_id, category_id, count(DISTINCT products.id) AS total_products,
           sum(quantity)::BIGINT AS total_stock,
           sum(coalesce(sent.price, products.price)::DECIMAL(38, 2) * quantity) AS total_value
    FROM products
    JOIN inventory ON inventory.product_id = products.id
    LEFT JOIN sent ON sent.product_id = products.id
    WHERE coalesce(sent.status, products.status) = 'active'
      AND store_id IN (SELECT id FROM stores) AND category_id IN (SELECT id FROM categories)
    GROUP BY ALL
)
SELECT store_id, category_id, stale.total_value AS stale_value,
       fresh.total_products, fresh.total_stock, fresh.total_value
FROM store_category_inventory AS stale FULL JOIN fresh USING (store_id, category_id)
