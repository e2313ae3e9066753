WITH edit AS (
    SELECT DISTINCT ON (category_id) * FROM catalog_edits
    WHERE edit_kind = 'put_category' AND category_id IS NOT NULL AND length(name) <= 100
    ORDER BY delivery_id DESC
), tree AS (
    SELECT id, name, parent_id, level, false AS is_new
    FROM categories ANTI JOIN edit ON category_id = id
    UNION ALL
    SELECT category_id, edit.name, edit.parent_id, if(id IS NULL, edit.level, categories.level),
           id IS NULL
    FROM edit LEFT JOIN categories ON id = category_id
)
SELECT row_number() OVER (ORDER BY is_new, id) AS category_key, id AS category_id,
       name AS category_name,
       (SELECT name FROM tree WHERE id = child.parent_id) AS parent_category_name, level, is_new
FROM tree AS child
