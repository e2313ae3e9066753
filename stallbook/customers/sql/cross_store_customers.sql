-- with customers/recent_customer_sales
WITH means AS (
    SELECT category_id, sum(price) AS total, count(*) AS n
    FROM products WHERE status = 'active' GROUP BY ALL
)
SELECT if(purchases >= 2 AND stores >= 2, 'cross_store', 'other') AS cohort,
       count(DISTINCT customer_id) AS customers,
       (sum(purchases) FILTER (is_first))::BIGINT AS purchases, sum(amount) AS revenue,
       avg(unit_price_at_sale) AS avg_unit_price,
       sum(if(price::DECIMAL(38, 2) * n > total, quantity_sold, 0)) / sum(quantity_sold)
           AS premium_share
FROM recent_customer_sales LEFT JOIN means USING (category_id)
GROUP BY cohort
