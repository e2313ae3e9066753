-- The mart's sales to registered customers from June to August, with each buyer's counts.
-- with mart/mart_sales
SELECT *, count(DISTINCT coalesce('basket ' || basket_id, 'sale ' || id)) OVER buyer AS purchases,
       count(DISTINCT store_id) OVER buyer AS stores,
       id = min(id) OVER buyer AS is_first
FROM mart_sales JOIN customer_accounts USING (customer_id)
WHERE sale_date BETWEEN '2026-06-01' AND '2026-08-31'
WINDOW buyer AS (PARTITION BY customer_id)
