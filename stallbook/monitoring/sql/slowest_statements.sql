-- with monitoring/slow_samples
SELECT query_text, count(*) AS executions, sum(micros)::BIGINT AS total_micros,
       max(micros) AS max_micros
FROM (
    SELECT database_name, pid, query_start, query_text, max(duration_micros) AS micros
    FROM slow_samples GROUP BY ALL
)
GROUP BY ALL
ORDER BY total_micros DESC, query_text LIMIT 5
