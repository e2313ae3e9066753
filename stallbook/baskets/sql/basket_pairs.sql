-- with mart/mart_sales
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS co_occurrence
FROM mart_sales AS a JOIN mart_sales AS b USING (basket_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
ORDER BY co_occurrence DESC, product_a, product_b LIMIT 10
