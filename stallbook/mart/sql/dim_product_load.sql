SELECT row_number() OVER (ORDER BY products.id) AS product_key, products.id AS product_id,
       products.name AS product_name, categories.name AS category_name, stores.name AS store_name,
       stores.id AS store_id, categories.id AS category_id, price, status, products.created_at
FROM products
LEFT JOIN stores ON stores.id = products.store_id
LEFT JOIN categories ON categories.id = products.category_id
