WITH checked AS (
    SELECT 'product_feed' AS table_name, delivery_id AS row_key,
           unnest(['store_id', 'name', 'price']) AS rule,
           unnest([store_id IS NULL, name IS NULL, price IS NULL]) AS broken
    FROM product_feed
    UNION
    SELECT 'sales_feed', delivery_id,
           unnest(['transaction_id', 'product_id', 'sale_date', 'quantity_sold',
                   'unit_price_at_sale']),
           unnest([transaction_id IS NULL, product_id IS NULL, sale_date IS NULL,
                   quantity_sold IS NULL, unit_price_at_sale IS NULL])
    FROM sales_feed
    UNION
    SELECT 'catalog_edits', delivery_id, 'name', name IS NULL
    FROM catalog_edits WHERE edit_kind IN ('put_store', 'put_category')
)
SELECT table_name, rule, row_key FROM checked WHERE broken
