-- with mart/mart_sales
WITH totals AS (
    SELECT category_id, category_name, sum(amount) AS revenue,
           nullif((sum(sum(amount)) OVER () * 100)::HUGEINT, 0) AS all_cents
    FROM mart_sales GROUP BY category_id, category_name
)
SELECT category_id, category_name, revenue,
       ((20000 * (revenue * 100)::HUGEINT + all_cents) // (2 * all_cents))::DECIMAL(36, 0) * 0.01
           AS share_percent
FROM totals
ORDER BY revenue DESC, category_id
