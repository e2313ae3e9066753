-- with mart/mart_sales
-- with mart/placed_products
-- with mart/latest_product_states
-- with mart/dim_store_upsert
-- with mart/dim_category_upsert
-- with sales/valid_deliveries
WITH placed AS (
    SELECT product_id, store_id, category_id
    FROM placed_products ANTI JOIN latest_product_states USING (product_id)
    UNION ALL
    SELECT product_id, store_id, category_id
    FROM latest_product_states
    SEMI JOIN dim_store_upsert USING (store_id)
    SEMI JOIN dim_category_upsert USING (category_id)
), appended AS (
    SELECT DISTINCT ON (transaction_id) store_id, category_id, amount, true AS appended
    FROM valid_deliveries JOIN placed USING (product_id)
    WHERE year(sale_date) = 2026 AND transaction_id NOT IN (SELECT id FROM mart_sales)
    ORDER BY delivery_id
)
SELECT store_id, category_id, store_name, category_name,
       count(*) FILTER (NOT appended) AS old_sales, count(*) FILTER (appended) AS new_sales,
       sum(amount) AS total_revenue
FROM (SELECT * FROM appended UNION ALL SELECT store_id, category_id, amount, false FROM mart_sales)
JOIN dim_store_upsert USING (store_id)
JOIN dim_category_upsert USING (category_id)
GROUP BY ALL
