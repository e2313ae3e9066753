-- with mart/latest_product_states
WITH merged AS (
    SELECT id, name, store_id, category_id, price, status, created_at, 'kept' AS merge_result
    FROM products ANTI JOIN latest_product_states ON product_id = id
    UNION ALL
    SELECT product_id, sent.name, sent.store_id, sent.category_id, sent.price, sent.status,
           if(id IS NULL, sent.created_at, products.created_at),
           if(id IS NULL, 'inserted', 'updated')
    FROM latest_product_states AS sent LEFT JOIN products ON id = product_id
)
SELECT row_number() OVER (ORDER BY merge_result = 'inserted', merged.id) AS product_key,
       merged.id AS product_id, merged.name AS product_name, categories.name AS category_name,
       stores.name AS store_name, stores.id AS store_id, categories.id AS category_id,
       price::DECIMAL(15, 2) AS price, status, merged.created_at, merge_result
FROM merged
LEFT JOIN stores ON stores.id = merged.store_id
LEFT JOIN categories ON categories.id = merged.category_id
