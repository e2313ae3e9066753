-- with mart/dim_time_load
-- with mart/placed_products
WITH facts AS (
    SELECT sale_date, quantity_sold, unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount,
           row_number() OVER (ORDER BY year(sale_date) <> 2026, sale_date) AS sales_key
    FROM sales_transactions JOIN placed_products USING (product_id)
)
SELECT year, month, count(DISTINCT full_date)::INT AS days, count(sales_key) AS sales,
       coalesce(sum(quantity_sold), 0)::BIGINT AS total_quantity,
       coalesce(sum(amount), 0) AS total_revenue,
       min(sales_key) AS lowest_sales_key, max(sales_key) AS highest_sales_key
FROM dim_time_load LEFT JOIN facts ON sale_date = full_date
GROUP BY year, month
ORDER BY year, month
