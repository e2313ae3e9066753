-- with staging/staged_offers
SELECT id AS import_id, name_text AS name, greatest(offer.price, 0)::DECIMAL(15, 2) AS price,
       if(stock < 0 OR NOT has_stock, 0, stock) AS stock_quantity,
       (SELECT min(id) FROM categories WHERE categories.name = category) AS category_id,
       'active' AS status
FROM staged_offers AS offer
WHERE offer.status = 'pending' AND flaw IS NULL AND name_is_string AND length(name_text) <= 255
  AND abs(offer.price::HUGEINT) < 10000000000000
