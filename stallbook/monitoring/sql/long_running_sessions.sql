-- with monitoring/slow_samples
SELECT database_name, pid, * EXCLUDE (database_name, pid, query_start) FROM slow_samples
