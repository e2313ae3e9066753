SELECT category_id, categories.name AS category_name, products.id AS product_id,
       products.name AS product_name, price,
       lag(price) OVER cheapest_first AS cheaper_than_current,
       lead(price) OVER cheapest_first AS more_expensive_than_current
FROM products JOIN categories ON categories.id = category_id
WHERE status = 'active'
WINDOW cheapest_first AS (PARTITION BY category_id ORDER BY price, products.id)
