-- with catalog/active_stock
SELECT store_id, store_name, count(DISTINCT product_id) AS total_active_products,
       sum(quantity)::BIGINT AS total_items_in_stock, sum(worth) AS total_inventory_value
FROM active_stock
GROUP BY ALL
ORDER BY total_inventory_value DESC, store_id
