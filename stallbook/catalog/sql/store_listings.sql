-- Every product whose store exists, with the store's name.
SELECT products.* RENAME (id AS product_id, name AS product_name), stores.name AS store_name
FROM products JOIN stores ON stores.id = products.store_id
