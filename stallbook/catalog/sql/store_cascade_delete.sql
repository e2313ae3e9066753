WITH closed AS (
    SELECT id FROM stores
    WHERE id IN (SELECT store_id FROM catalog_edits WHERE edit_kind = 'delete_store')
), delisted AS (
    SELECT id AS product_id, store_id FROM products WHERE store_id IN (SELECT id FROM closed)
)
SELECT 'stores' AS table_name, id AS row_id, id AS store_id FROM closed
UNION ALL SELECT 'products', product_id, store_id FROM delisted
UNION ALL SELECT 'inventory', id, store_id FROM inventory JOIN delisted USING (product_id)
UNION ALL
SELECT 'sales_transactions', id, store_id FROM sales_transactions JOIN delisted USING (product_id)
