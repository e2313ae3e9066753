-- The products whose store and category exist.
-- with catalog/store_listings
SELECT product_id, product_name, price, store_id, store_name, category_id, name AS category_name
FROM store_listings JOIN categories ON categories.id = category_id
