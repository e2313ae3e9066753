-- with staging/staged_offers
SELECT id, source_system, name_text AS extracted_name, price AS extracted_price, imported_at
FROM staged_offers WHERE status = 'pending'
