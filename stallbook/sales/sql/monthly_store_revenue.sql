-- with sales/store_sales
SELECT store_name AS name, sale_month AS month, sum(amount) AS revenue FROM store_sales GROUP BY ALL
