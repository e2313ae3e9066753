-- with catalog/inventory_moving_average
SELECT product_id, count(*) OVER (PARTITION BY product_id) AS records,
       quantity AS latest_quantity, last_updated, moving_avg_3steps
FROM inventory_moving_average
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated NULLS LAST, inventory_id)
        = records
