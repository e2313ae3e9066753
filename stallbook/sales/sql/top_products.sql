-- with mart/mart_sales
SELECT product_name, store_name, sum(quantity_sold)::BIGINT AS total_sold,
       sum(amount) AS total_revenue
FROM mart_sales WHERE sale_month = '2026-08-01' GROUP BY ALL
ORDER BY total_sold DESC, product_name, store_name LIMIT 10
