-- with catalog/store_listings
SELECT store_id, store_name, product_id, product_name, price
FROM store_listings
QUALIFY count(*) FILTER (status = 'active') OVER (PARTITION BY store_id) > 3
ORDER BY store_name, price DESC, product_id
