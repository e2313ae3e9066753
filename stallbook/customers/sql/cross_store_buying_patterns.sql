-- with customers/recent_customer_sales
SELECT customer_id, city, age_group, purchases, stores, sum(amount) AS revenue,
       max(sale_date) AS last_sale_date,
       first(category_id ORDER BY spent DESC, category_id) AS top_category_id
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id, category_id) AS spent
    FROM recent_customer_sales
)
WHERE purchases >= 2 AND stores >= 2
GROUP BY ALL
