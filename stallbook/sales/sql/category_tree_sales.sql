-- with mart/mart_sales
-- with catalog/category_subtrees
SELECT top_id AS category_id, name AS category_name, count(DISTINCT member_id) AS subtree_size,
       coalesce(sum(amount) FILTER (member_id = top_id), 0) AS own_revenue,
       coalesce(sum(amount), 0) AS tree_revenue,
       coalesce(sum(quantity_sold), 0)::BIGINT AS tree_quantity
FROM category_subtrees
JOIN categories ON categories.id = top_id
LEFT JOIN mart_sales ON mart_sales.category_id = member_id
GROUP BY top_id, name
