"""Index usage and slow query reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import micros_between
from stallbook.functions.sizes import format_bytes
from stallbook.operators.layout import sort_with_tiebreaker

# LIKE pattern matching the monitor's own sampling queries.
MONITOR_STATEMENT = "%pg_stat_activity%"
SLOW_MICROS = 100_000


def least_used_indexes(usage: DataFrame, schema: str) -> DataFrame:
    """Return the schema's indexes, ordered by scan count ascending and then size descending."""
    indexes = usage.filter(F.col("schemaname") == schema).select(
        "database_name",
        F.col("schemaname").alias("schema_name"),
        F.col("relname").alias("table_name"),
        F.col("indexrelname").alias("index_name"),
        F.col("idx_scan").alias("use_count"),
        "size_bytes",
    )
    sorted_df = sort_with_tiebreaker(
        indexes, "use_count", F.desc_nulls_first("size_bytes")
    )
    return sorted_df.withColumn("size", format_bytes(F.col("size_bytes")))


def unused_index_space(usage: DataFrame, schema: str) -> DataFrame:
    """Return the reclaimable space for each database with unused indexes in the schema.

    Indexes exported more than once are deduplicated and count as unused only if never scanned.
    """
    return (
        usage.filter(F.col("schemaname") == schema)
        .groupBy("database_name", "relname", "indexrelname")
        .agg(F.max("idx_scan").alias("uses"), F.max("size_bytes").alias("size_bytes"))
        .filter(F.col("uses") == 0)
        .groupBy("database_name")
        .agg(
            F.count("*").alias("unused_indexes"),
            F.zeroifnull(F.sum("size_bytes")).alias("size_bytes"),
        )
        .orderBy(F.desc("size_bytes"), "database_name")
        .withColumn("size", format_bytes(F.col("size_bytes")))
    )


def long_running_sessions(slow_samples: DataFrame) -> DataFrame:
    """Return session details for each ``filter_slow_samples`` row, longest duration first."""
    sessions = slow_samples.select(
        "database_name",
        "pid",
        "usename",
        "application_name",
        "client_addr",
        "state",
        "query_text",
        "sampled_at",
        "duration_micros",
    )
    return sort_with_tiebreaker(sessions, F.desc("duration_micros"))


def slowest_statements(slow_samples: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` statements in ``slow_samples`` by total execution time.

    Executions sampled more than once are deduplicated, keeping the longest duration.
    """
    return (
        slow_samples.groupBy("database_name", "pid", "query_start", "query_text")
        .agg(F.max("duration_micros").alias("micros"))
        .groupBy("query_text")
        .agg(
            F.count("*").alias("executions"),
            F.sum("micros").alias("total_micros"),
            F.max("micros").alias("max_micros"),
        )
        .orderBy(F.desc("total_micros"), "query_text")
        .limit(k)
    )


def filter_slow_samples(
    activity: DataFrame,
    slow_micros: int = SLOW_MICROS,
    exclude: str = MONITOR_STATEMENT,
) -> DataFrame:
    """Return active query samples that exceed ``slow_micros`` and do not match ``exclude``."""
    running = (F.col("state") == "active") & ~F.col("query_text").like(exclude)
    duration = micros_between(F.col("query_start"), F.col("sampled_at"))
    slow_samples = activity.filter((duration > slow_micros) & running)
    return slow_samples.withColumn("duration_micros", duration)
