WITH scaled AS (
    SELECT *, [round(size_bytes / 1024 ** step)::BIGINT FOR step IN range(6)] AS in_units,
           least(6, 1 + len([n FOR n IN in_units IF abs(n) >= 10240])) AS unit
    FROM index_usage WHERE schemaname = 'public'
)
SELECT database_name, schemaname AS schema_name, relname AS table_name, indexrelname AS index_name,
       idx_scan AS use_count, size_bytes,
       in_units[unit] || ' ' || ['bytes', 'kB', 'MB', 'GB', 'TB', 'PB'][unit] AS size
FROM scaled
