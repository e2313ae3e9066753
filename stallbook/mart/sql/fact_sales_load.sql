-- with mart/mart_sales
-- with mart/dim_product_load
-- with mart/dim_store_load
-- with mart/dim_category_load
SELECT row_number() OVER (ORDER BY sale_month, store_key, id) AS sales_key,
       product_key, store_key, dayofyear(sale_date) AS time_key, category_key, quantity_sold,
       unit_price_at_sale AS unit_price, amount::DECIMAL(15, 2) AS total_amount,
       0::DECIMAL(15, 2) AS discount_amount, id AS transaction_id, sale_date, basket_id,
       product_id, mart_sales.store_id, mart_sales.category_id
FROM mart_sales
JOIN dim_store_load USING (store_id)
JOIN dim_category_load USING (category_id)
JOIN dim_product_load USING (product_id)
