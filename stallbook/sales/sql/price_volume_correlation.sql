-- with mart/mart_sales
SELECT category_id, category_name, count(*) AS products,
       if(count(DISTINCT price) > 1 AND count(DISTINCT units) > 1, corr(price, units), NULL)
           AS correlation
FROM (
    SELECT category_id, category_name, product_id, price, sum(quantity_sold) AS units
    FROM mart_sales GROUP BY ALL
)
GROUP BY ALL
