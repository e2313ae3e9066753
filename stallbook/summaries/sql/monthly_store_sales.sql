-- with sales/store_sales
SELECT store_id, store_name, sale_month, count(*) AS total_transactions,
       sum(quantity_sold)::BIGINT AS total_items_sold, sum(amount) AS total_revenue
FROM store_sales GROUP BY ALL
ORDER BY store_name, sale_month, store_id
