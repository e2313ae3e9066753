-- with summaries/monthly_store_sales
SELECT * FROM monthly_store_sales
