-- with mart/mart_sales
SELECT rpad(dayname(sale_date), 9, ' ') AS day_name, count(*) AS number_of_sales,
       sum(amount) AS total_revenue,
       (((sum(amount) * 100)::HUGEINT + 50 * count(*)) // (100 * count(*)))::DECIMAL(38, 0)
           AS avg_order_value
FROM mart_sales GROUP BY day_name
ORDER BY min(dayofweek(sale_date))
