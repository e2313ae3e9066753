-- with mart/mart_sales
SELECT 'next_month' AS prediction,
       round(avg(y) + regr_slope(y, x) * (count(*) + 1) / 2) AS predicted_revenue
FROM (
    SELECT rank() OVER (ORDER BY sale_month) AS x, sum(amount) AS y
    FROM mart_sales GROUP BY sale_month
)
HAVING count(*) > 1
UNION ALL
SELECT 'next_month', NULL FROM mart_sales HAVING count(DISTINCT sale_month) = 1
