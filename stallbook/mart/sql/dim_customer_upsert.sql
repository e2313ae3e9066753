-- with mart/dim_customer_load
WITH sent AS (
    SELECT DISTINCT ON (customer_id) * FROM customer_feed
    WHERE customer_id IS NOT NULL
      AND coalesce(length(full_name), 0) <= 255 AND coalesce(length(email), 0) <= 255
      AND coalesce(length(city), 0) <= 100 AND coalesce(length(age_group), 0) <= 20
    ORDER BY delivery_id DESC
), merged AS (
    SELECT * EXCLUDE (customer_key), 'kept' AS merge_result, customer_key AS previous_key
    FROM dim_customer_load ANTI JOIN sent USING (customer_id)
    UNION ALL
    SELECT customer_id, sent.full_name, sent.email, sent.city,
           if(customer_key IS NULL, sent.registration_date, stored.registration_date),
           sent.age_group, coalesce(etl_created_at, TIMESTAMP '2026-10-02'),
           if(customer_key IS NULL, 'inserted', 'updated'), customer_key
    FROM sent LEFT JOIN dim_customer_load AS stored USING (customer_id)
)
SELECT row_number() OVER (ORDER BY merge_result = 'inserted', customer_id) AS customer_key, *
FROM merged
