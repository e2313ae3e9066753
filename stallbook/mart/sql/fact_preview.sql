-- with mart/mart_sales
SELECT row_number() OVER (ORDER BY sale_month, store_id, id) AS sales_key, id AS transaction_id,
       product_name, store_name, sale_date, quantity_sold, amount::DECIMAL(15, 2) AS total_amount
FROM mart_sales
ORDER BY id LIMIT 5
