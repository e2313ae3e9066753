-- with mart/dim_product_upsert
SELECT * EXCLUDE (merge_result) FROM dim_product_upsert
