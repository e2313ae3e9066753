-- Each step extends every occurrence of a frequent set by a higher product of its basket.
-- with baskets/basket_items
WITH RECURSIVE found AS (
    SELECT basket_id, [product_id] AS products, baskets, all_baskets
    FROM basket_items WHERE baskets >= greatest(5, all_baskets / 10000)
    UNION ALL
    SELECT basket_id, list_append(products, product_id),
           count(*) OVER (PARTITION BY products, product_id) AS together, found.all_baskets
    FROM found JOIN basket_items USING (basket_id)
    WHERE product_id > products[-1]
    QUALIFY together >= greatest(5, found.all_baskets / 10000)
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       baskets, baskets / all_baskets AS support
FROM found WHERE len(products) > 1
