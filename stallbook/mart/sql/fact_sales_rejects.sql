SELECT sale.id AS transaction_id, product_id, sale_date,
       unit_price_at_sale::DECIMAL(38, 2) * quantity_sold AS amount,
       CASE WHEN products.id IS NULL THEN 'unknown_product'
            WHEN stores.id IS NULL THEN 'unknown_store'
            WHEN year(sale_date) <> 2026 THEN 'outside_calendar'
            WHEN categories.id IS NULL THEN 'no_category' END AS reason
FROM sales_transactions AS sale
LEFT JOIN products ON products.id = product_id
LEFT JOIN stores ON stores.id = store_id
LEFT JOIN categories ON categories.id = category_id
WHERE reason IS NOT NULL
