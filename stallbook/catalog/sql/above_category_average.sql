-- Prices are in whole cents, so that the percentage is rounded from its exact value.
WITH compared AS (
    SELECT products.id AS product_id, products.name AS product_name,
           categories.name AS category_name, price,
           (price * 100)::HUGEINT AS cents,
           sum((price * 100)::HUGEINT) FILTER (status = 'active') OVER category AS total,
           count(*) FILTER (status = 'active') OVER category AS n
    FROM products JOIN categories ON categories.id = category_id
    WINDOW category AS (PARTITION BY category_id)
)
SELECT product_id, product_name, category_name, price, total / n / 100 AS avg_price,
       ((20000 * (cents * n - total) + total) // nullif(2 * total, 0))::DECIMAL(36, 0) * 0.01
           AS percentage_above_avg
FROM compared
WHERE cents * n > total
ORDER BY percentage_above_avg DESC NULLS FIRST, product_id
