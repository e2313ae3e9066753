-- with catalog/store_listings
SELECT store_id, store_name, product_id, product_name, created_at,
       row_number() OVER oldest_first AS entry_order
FROM store_listings
WINDOW oldest_first AS (PARTITION BY store_id ORDER BY created_at NULLS LAST, product_id)
ORDER BY store_name, entry_order, product_id
