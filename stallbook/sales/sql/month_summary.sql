-- with mart/mart_sales
SELECT month_name, count(DISTINCT id) AS new_user_transactions,
       sum(amount) AS revenue_from_new_users
FROM mart_sales WHERE sale_month = '2026-08-01' GROUP BY ALL
