-- The sales keys are those of a feed that arrives in one batch.
-- with mart/placed_products
-- with sales/valid_deliveries
SELECT row_number() OVER (ORDER BY month(sale_date), transaction_id) AS sales_key,
       transaction_id, product_id, store_id, category_id, sale_date, quantity_sold,
       unit_price_at_sale::DECIMAL(15, 2) AS unit_price, amount::DECIMAL(15, 2) AS total_amount
FROM (
    SELECT DISTINCT ON (transaction_id) *
    FROM valid_deliveries JOIN placed_products USING (product_id)
    WHERE year(sale_date) = 2026
    ORDER BY delivery_id
)
