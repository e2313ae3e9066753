-- Each product's last feed message that is fit for the dimension.
SELECT DISTINCT ON (product_id) * FROM product_feed
WHERE product_id IS NOT NULL AND length(name) <= 255 AND price >= 0 AND price < 10000000000000
  AND coalesce(status, 'active') IN ('active', 'inactive', 'out_of_stock')
ORDER BY delivery_id DESC
