-- with customers/recent_customer_sales
-- with mart/dim_customer_upsert
WITH means AS (
    SELECT category_id, sum(price) AS total, count(*) AS n
    FROM products WHERE status = 'active' GROUP BY ALL
), lines AS (
    SELECT customer_id, purchases >= 2 AND stores >= 2 AS crosses, amount, quantity_sold AS units,
           if(price::DECIMAL(38, 2) * n > total, quantity_sold, 0) AS premium
    FROM recent_customer_sales LEFT JOIN means USING (category_id)
)
SELECT city, age_group, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT customer_id) FILTER (crosses IS NOT NULL) AS buyers,
       count(DISTINCT customer_id) FILTER (crosses) AS cross_store_buyers,
       coalesce(sum(amount), 0) AS revenue,
       coalesce(sum(amount) FILTER (crosses), 0) AS cross_store_revenue,
       sum(premium) FILTER (crosses) / sum(units) FILTER (crosses) AS cross_store_premium_share,
       sum(premium) FILTER (NOT crosses) / sum(units) FILTER (NOT crosses) AS other_premium_share
FROM dim_customer_upsert LEFT JOIN lines USING (customer_id)
GROUP BY city, age_group
