SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *,
       TIMESTAMP '2026-10-01' AS etl_created_at
FROM customer_accounts
