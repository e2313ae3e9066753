-- Each product of each basket once, with the number of baskets that hold it and of all baskets.
SELECT basket_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets,
       count(DISTINCT basket_id) OVER () AS all_baskets
FROM sales_transactions WHERE basket_id IS NOT NULL GROUP BY basket_id, product_id
