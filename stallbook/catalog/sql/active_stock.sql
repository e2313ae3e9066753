-- The stock records of active products whose store exists. The category name is null without one.
-- with catalog/store_listings
SELECT inventory.id AS inventory_id, store_id, store_name, category_id,
       categories.name AS category_name, product_id, product_name, quantity,
       price::DECIMAL(38, 2) * quantity AS worth
FROM inventory
JOIN store_listings USING (product_id)
LEFT JOIN categories ON categories.id = category_id
WHERE status = 'active'
