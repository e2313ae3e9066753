-- with summaries/monthly_store_category_sales
SELECT * FROM monthly_store_category_sales
WHERE store_name = (SELECT arg_min(name, id) FROM stores)
ORDER BY year, month_name, category_name
