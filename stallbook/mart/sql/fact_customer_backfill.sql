-- with mart/mart_sales
SELECT sale_month, count(*) AS sales, count(account.customer_id) AS sales_with_customer,
       count(DISTINCT account.customer_id) AS customers
FROM mart_sales
LEFT JOIN customer_accounts AS account ON account.customer_id = mart_sales.customer_id
GROUP BY sale_month
ORDER BY sale_month
