-- The feed's first valid message for each new sale of a known product.
-- with sales/valid_deliveries
SELECT DISTINCT ON (transaction_id) transaction_id AS id, *
FROM valid_deliveries
WHERE product_id IN (SELECT id FROM products)
  AND transaction_id NOT IN (SELECT id FROM sales_transactions)
ORDER BY delivery_id
