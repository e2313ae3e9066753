-- with mart/mart_sales
WITH months AS (
    SELECT store_name, 2026 AS year, month(sale_month)::INT AS month, sum(amount) AS revenue,
           lag(sum(amount)) OVER (PARTITION BY store_name ORDER BY sale_month) AS prev_month_revenue
    FROM mart_sales GROUP BY store_name, sale_month
), in_cents AS (
    SELECT *, ((revenue - prev_month_revenue) * 100)::HUGEINT AS gain,
           nullif((prev_month_revenue * 100)::HUGEINT, 0) AS base
    FROM months
)
SELECT * EXCLUDE (gain, base),
       (sign(gain) * ((20000 * abs(gain) + base) // (2 * base)))::DECIMAL(36, 0) * 0.01
           AS growth_percent
FROM in_cents
ORDER BY store_name, month
