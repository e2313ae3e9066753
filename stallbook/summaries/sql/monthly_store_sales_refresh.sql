-- with catalog/store_listings
-- with sales/added_sales
WITH sales AS (
    SELECT product_id, sale_date, quantity_sold, amount, true AS is_new FROM added_sales
    UNION ALL
    SELECT product_id, sale_date, quantity_sold,
           unit_price_at_sale::DECIMAL(38, 2) * quantity_sold, false
    FROM sales_transactions
)
SELECT store_id, store_name, date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) AS total_transactions, sum(quantity_sold)::BIGINT AS total_items_sold,
       sum(amount) AS total_revenue, sum(amount) FILTER (NOT is_new) AS stale_revenue
FROM sales JOIN store_listings USING (product_id)
GROUP BY ALL
