-- with mart/mart_sales
-- with sales/store_sales
SELECT source.store_id, source.sale_month,
       count(*) AS source_sales, sum(source.amount) AS source_revenue,
       count(mart.id) AS mart_sales, coalesce(sum(mart.amount), 0) AS mart_revenue,
       source_revenue - mart_revenue AS missing_revenue, count(*) = count(mart.id) AS agrees
FROM store_sales AS source LEFT JOIN mart_sales AS mart ON mart.id = source.id
GROUP BY source.store_id, source.sale_month
