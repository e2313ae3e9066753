WITH checked AS (
    SELECT 'product_feed' AS table_name, delivery_id AS row_key,
           unnest(['name', 'status', 'sku', 'price']) AS rule,
           unnest([length(name) > 255, length(status) > 20, length(sku) > 50,
                   abs(price) >= 10000000000000]) AS broken
    FROM product_feed
    UNION
    SELECT 'catalog_edits', delivery_id, unnest(['phone', 'name']),
           unnest([
               length(phone) > 20,
               length(name) > CASE edit_kind WHEN 'put_store' THEN 255
                                             WHEN 'put_category' THEN 100 END
           ])
    FROM catalog_edits
    UNION
    SELECT 'sales_feed', delivery_id, 'unit_price_at_sale',
           abs(unit_price_at_sale) >= 10000000000000
    FROM sales_feed
    UNION
    SELECT 'staging_raw_imports', id, 'raw_data', NOT json_valid(raw_data) FROM staging_raw_imports
)
SELECT table_name, rule, row_key FROM checked WHERE broken
