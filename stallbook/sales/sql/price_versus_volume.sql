-- with mart/mart_sales
SELECT product_name, price AS product_price, sum(quantity_sold)::BIGINT AS total_sold,
       count(*) AS number_of_transactions
FROM mart_sales GROUP BY ALL
ORDER BY product_price DESC, product_name
