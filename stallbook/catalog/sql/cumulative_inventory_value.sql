-- with catalog/active_stock
SELECT inventory_id, store_id, store_name, product_id, product_name, quantity,
       worth AS inventory_value,
       sum(worth) OVER (PARTITION BY store_id ORDER BY product_id) AS cumulative_inventory_value
FROM active_stock
ORDER BY store_name, product_id, inventory_id
