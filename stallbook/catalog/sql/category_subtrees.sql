-- Each category with each category at or below it.
WITH RECURSIVE below(top_id, member_id) AS (
    SELECT id, id FROM categories
    UNION
    SELECT top_id, id FROM below JOIN categories ON parent_id = member_id
)
SELECT * FROM below
