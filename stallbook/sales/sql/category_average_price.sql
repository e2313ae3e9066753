-- with mart/mart_sales
SELECT category_name,
       (((sum(unit_price_at_sale) * 100)::HUGEINT + 50 * count(*)) // (100 * count(*)))
           ::DECIMAL(38, 0) AS avg_price,
       avg_price AS avg_price_per_unit
FROM mart_sales GROUP BY category_name
ORDER BY avg_price DESC, category_name
