SELECT row_number() OVER (ORDER BY id) AS category_key, id AS category_id, name AS category_name,
       (SELECT name FROM categories WHERE id = child.parent_id) AS parent_category_name, level
FROM categories AS child
