-- with catalog/store_listings
SELECT store_id, store_name, product_id, product_name, price,
       rank() OVER dearest_first AS price_rank,
       dense_rank() OVER dearest_first AS price_dense_rank
FROM store_listings
WHERE status = 'active'
WINDOW dearest_first AS (PARTITION BY store_id ORDER BY price DESC)
ORDER BY store_name, price_rank, product_id
