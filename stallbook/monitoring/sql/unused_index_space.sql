WITH unused AS (
    SELECT database_name, max(size_bytes) AS bytes
    FROM index_usage WHERE schemaname = 'public'
    GROUP BY database_name, relname, indexrelname HAVING max(idx_scan) = 0
), totals AS (
    SELECT database_name, count(*) AS unused_indexes, coalesce(sum(bytes), 0)::BIGINT AS size_bytes
    FROM unused GROUP BY ALL
), scaled AS (
    SELECT *, [round(size_bytes / 1024 ** step)::BIGINT FOR step IN range(6)] AS in_units,
           least(6, 1 + len([n FOR n IN in_units IF abs(n) >= 10240])) AS unit
    FROM totals
)
SELECT database_name, unused_indexes, size_bytes,
       in_units[unit] || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][unit] AS size
FROM scaled
ORDER BY size_bytes DESC, database_name
