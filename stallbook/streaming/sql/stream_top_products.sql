-- with mart/mart_sales
SELECT sale_month, (row_number() OVER best_first)::INT AS sales_rank, product_name, store_name,
       sum(quantity_sold)::BIGINT AS total_sold, sum(amount) AS total_revenue
FROM mart_sales
GROUP BY sale_month, product_name, store_name
WINDOW best_first AS (
    PARTITION BY sale_month ORDER BY sum(quantity_sold) DESC, product_name, store_name
)
QUALIFY sales_rank <= 10
