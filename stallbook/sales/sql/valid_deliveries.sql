-- The messages of the sales feed that make a valid sale.
SELECT *, unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount
FROM sales_feed
WHERE transaction_id IS NOT NULL AND sale_date IS NOT NULL
  AND quantity_sold > 0 AND unit_price_at_sale >= 0 AND amount < 10000000000000
