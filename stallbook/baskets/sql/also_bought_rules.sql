-- with baskets/basket_items
SELECT own.product_id,
       row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id)::INT
           AS rule_rank,
       other.product_id AS other_product_id, count(*) AS shared_baskets,
       count(*) / own.baskets AS confidence,
       confidence * own.all_baskets / other.baskets AS lift
FROM basket_items AS own JOIN basket_items AS other USING (basket_id)
WHERE own.product_id <> other.product_id
GROUP BY own.product_id, other.product_id, own.baskets, other.baskets, own.all_baskets
HAVING count(*) >= 3
QUALIFY rule_rank <= 5
