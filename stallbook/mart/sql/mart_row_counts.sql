-- with mart/mart_rebuild
-- with mart/mart_sales
SELECT *, if(table_name = 'fact_sales', (SELECT sum(amount) FROM mart_sales), NULL) AS total_amount
FROM mart_rebuild
