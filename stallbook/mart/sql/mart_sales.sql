-- The sales that the mart holds, with everything that its dimensions know of them.
-- with mart/placed_products
SELECT *, unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount,
       date_trunc('month', sale_date)::DATE AS sale_month,
       rpad(monthname(sale_date), 9, ' ') AS month_name
FROM sales_transactions JOIN placed_products USING (product_id)
WHERE year(sale_date) = 2026
