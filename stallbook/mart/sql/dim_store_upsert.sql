WITH edit AS (
    SELECT DISTINCT ON (store_id) * FROM catalog_edits
    WHERE edit_kind = 'put_store' AND store_id IS NOT NULL
      AND length(name) <= 255 AND coalesce(length(phone), 0) <= 20
    ORDER BY delivery_id DESC
), merged AS (
    SELECT id AS store_id, name AS store_name, address, phone, created_at, 'kept' AS merge_result
    FROM stores ANTI JOIN edit ON edit.store_id = id
    UNION ALL
    SELECT store_id, edit.name, edit.address, edit.phone,
           if(id IS NULL, edit.created_at, stores.created_at), if(id IS NULL, 'inserted', 'updated')
    FROM edit LEFT JOIN stores ON id = store_id
)
SELECT row_number() OVER (ORDER BY merge_result = 'inserted', store_id) AS store_key, * FROM merged
