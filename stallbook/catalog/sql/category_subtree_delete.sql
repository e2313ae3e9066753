-- with catalog/category_subtrees
WITH requests AS (
    SELECT DISTINCT category_id AS top_id
    FROM catalog_edits WHERE edit_kind = 'delete_category' AND category_id IS NOT NULL
)
SELECT top_id AS category_id,
       CASE WHEN count(member_id) = 0 THEN 'unknown'
            WHEN count(products.id) > 0 THEN 'blocked'
            ELSE 'deleted' END AS outcome,
       count(DISTINCT member_id) AS subtree_size, count(products.id) AS products_in_use
FROM requests
LEFT JOIN category_subtrees USING (top_id)
LEFT JOIN products ON products.category_id = member_id
GROUP BY top_id
