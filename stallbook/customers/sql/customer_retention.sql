WITH dated AS (
    SELECT customer_id, sale_date,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS first_month
    FROM sales_transactions WHERE year(sale_date) = 2026 AND customer_id IS NOT NULL
), cohorts AS (
    SELECT first_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL
)
SELECT first_month, (month(sale_date) - month(first_month))::INT AS months_on,
       count(DISTINCT customer_id) AS customers, customers / size AS retention
FROM dated JOIN cohorts USING (first_month)
GROUP BY first_month, months_on, size
ORDER BY first_month, months_on
