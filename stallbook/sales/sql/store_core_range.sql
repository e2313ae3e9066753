-- with mart/mart_sales
WITH ranked AS (
    SELECT store_id, row_number() OVER best_first AS products,
           sum(sum(amount)) OVER best_first AS so_far,
           sum(sum(amount)) OVER (PARTITION BY store_id) AS revenue
    FROM mart_sales GROUP BY store_id, product_id
    WINDOW best_first AS (PARTITION BY store_id ORDER BY sum(amount) DESC, product_id)
)
SELECT store_id, count(*) AS sold_products,
       if(revenue = 0, 0, min(products) FILTER (so_far * 100 >= revenue * 80)) AS core_products,
       revenue
FROM ranked GROUP BY store_id, revenue
