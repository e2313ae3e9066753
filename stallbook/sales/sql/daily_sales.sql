-- with mart/mart_sales
WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM mart_sales
), totals AS (
    SELECT sale_date, count(id) AS sales, coalesce(sum(amount), 0) AS revenue
    FROM days LEFT JOIN mart_sales USING (sale_date) GROUP BY ALL
)
SELECT *, (((sum(revenue) OVER week * 200)::HUGEINT + count(*) OVER week)
           // (2 * count(*) OVER week))::DECIMAL(36, 0) * 0.01 AS weekly_mean_revenue
FROM totals
WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
ORDER BY sale_date
