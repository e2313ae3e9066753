-- with mart/mart_sales
SELECT sale_month,
       CASE WHEN registration_date IS NULL THEN 'unknown'
            WHEN date_trunc('month', registration_date) = sale_month THEN 'new'
            ELSE 'existing' END AS buyer_type,
       count(DISTINCT customer_id) AS customers, count(*) AS transactions, sum(amount) AS revenue
FROM mart_sales LEFT JOIN customer_accounts USING (customer_id)
GROUP BY ALL
