-- Every staging row with the last value of each payload key, as text, and what is wrong with it.
WITH objects AS (
    SELECT id, CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS body
    FROM staging_raw_imports
    WHERE json_type(body) = 'OBJECT'
), entries AS (
    SELECT objects.id, entry.key, last(entry.value ORDER BY entry.id) AS value,
           last(entry.type ORDER BY entry.id) AS type
    FROM objects, json_each(body) AS entry
    GROUP BY objects.id, entry.key
), fields AS (
    SELECT id,
           any_value(value ->> '$') FILTER (key = 'product_name') AS name_text,
           any_value(value ->> '$') FILTER (key = 'price') AS price_text,
           any_value(value ->> '$') FILTER (key = 'stock') AS stock_text,
           any_value(value ->> '$') FILTER (key = 'category' AND type = 'VARCHAR') AS category,
           bool_or(key = 'product_name' AND type = 'VARCHAR') AS name_is_string,
           bool_or(key = 'stock') AS has_stock
    FROM entries GROUP BY id
)
SELECT staging_raw_imports.*, fields.* EXCLUDE (id),
       if(price_text SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(price_text AS BIGINT), NULL) AS price,
       if(stock_text SIMILAR TO ' *[+-]?[0-9]+ *', try_cast(stock_text AS INT), NULL) AS stock,
       CASE WHEN body IS NULL THEN 'not_object'
            WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
            WHEN stock_text IS NOT NULL AND stock IS NULL THEN 'bad_stock' END AS flaw
FROM staging_raw_imports LEFT JOIN objects USING (id) LEFT JOIN fields USING (id)
