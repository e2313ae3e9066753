-- with staging/staged_offers
SELECT source_system, count(*) AS offers, count(flaw) AS unreadable,
       count(*) FILTER (flaw IS NULL AND least(price, stock) < 0) AS corrected,
       max(imported_at) AS last_imported_at
FROM staged_offers WHERE status = 'pending' GROUP BY ALL
