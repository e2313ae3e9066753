-- with mart/mart_sales
SELECT store_name, category_name, 2026 AS year, month_name, sum(amount) AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_items, count(*) AS transaction_count
FROM mart_sales
GROUP BY store_name, category_name, sale_month, month_name
ORDER BY store_name, category_name, sale_month
