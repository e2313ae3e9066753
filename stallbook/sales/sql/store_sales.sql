-- The sales of any date whose product and store exist.
-- with catalog/store_listings
SELECT sales_transactions.*, store_id, store_name,
       unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount,
       date_trunc('month', sale_date)::DATE AS sale_month
FROM sales_transactions JOIN store_listings USING (product_id)
