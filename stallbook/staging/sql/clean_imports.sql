-- with staging/staged_offers
SELECT id, name_text AS product_name, price AS raw_price, stock AS raw_stock,
       if(price < 0, 0, price) AS cleaned_price, if(stock < 0, 0, stock) AS cleaned_stock
FROM staged_offers WHERE status = 'pending' AND flaw IS NULL
