-- with catalog/active_stock
SELECT store_id, store_name, category_id, category_name,
       count(DISTINCT product_id) AS total_products, sum(quantity)::BIGINT AS total_stock,
       sum(worth) AS total_value
FROM active_stock WHERE category_name IS NOT NULL GROUP BY ALL
ORDER BY total_value DESC, store_id, category_id
