-- with staging/staged_offers
SELECT id, status, error_message, processed_at
FROM staging_raw_imports WHERE status IS DISTINCT FROM 'pending'
UNION ALL
SELECT id, if(flaw IS NULL, 'success', 'failed'), flaw, TIMESTAMP '2026-10-01'
FROM staged_offers WHERE status = 'pending'
