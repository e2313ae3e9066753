-- with mart/mart_sales
SELECT store_name, month_name, monthly_revenue,
       sum(monthly_revenue) OVER (PARTITION BY store_name ORDER BY sale_month) AS cumulative_revenue
FROM (
    SELECT store_name, sale_month, month_name, sum(amount) AS monthly_revenue
    FROM mart_sales GROUP BY ALL
)
ORDER BY store_name, sale_month
