-- with mart/mart_sales
SELECT category_name, 2026 AS year, month_name, sum(amount) AS total_revenue,
       sum(quantity_sold)::BIGINT AS total_quantity
FROM mart_sales
GROUP BY category_name, sale_month, month_name
ORDER BY sale_month, category_name
