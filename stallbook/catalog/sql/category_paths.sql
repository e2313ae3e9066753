WITH RECURSIVE reached AS (
    SELECT id, id AS root_id, 1 AS depth, name AS path FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, root_id, depth + 1, path || ' > ' || name
    FROM reached JOIN categories AS child ON child.parent_id = reached.id
)
SELECT id AS category_id, root_id, depth, path, coalesce(depth = level, false) AS level_ok
FROM categories LEFT JOIN reached USING (id)
