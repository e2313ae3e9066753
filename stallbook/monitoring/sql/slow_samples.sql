-- The samples of statements, other than the monitor's, that had run for over 0.1 seconds.
SELECT *, epoch_us(sampled_at) - epoch_us(query_start) AS duration_micros
FROM session_activity
WHERE duration_micros > 100000 AND state = 'active' AND query_text NOT LIKE '%pg_stat_activity%'
