-- with mart/mart_sales
SELECT * FROM (VALUES
    ('dim_time', 365),
    ('dim_store', (SELECT count(*) FROM stores)),
    ('dim_category', (SELECT count(*) FROM categories)),
    ('dim_product', (SELECT count(*) FROM products)),
    ('fact_sales', (SELECT count(*) FROM mart_sales))
) AS counts(table_name, row_count)
