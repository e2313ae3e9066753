SELECT id AS inventory_id, product_id, quantity, last_updated,
       avg(quantity) OVER last_three AS moving_avg_3steps
FROM inventory
WINDOW last_three AS (PARTITION BY product_id ORDER BY last_updated NULLS LAST, id ROWS 2 PRECEDING)
ORDER BY product_id, last_updated NULLS LAST, id
