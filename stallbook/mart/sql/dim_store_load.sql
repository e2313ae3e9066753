SELECT row_number() OVER (ORDER BY id) AS store_key, id AS store_id, name AS store_name,
       address, phone, created_at
FROM stores
