"""Monitoring jobs that run against a directory of source exports."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.monitoring import reports
from stallbook.sources.exports import Exports


def least_used_indexes(
    spark: SparkSession, source_dir: str, *, schema: str = "public"
) -> DataFrame:
    """List indexes across all databases, ordered by fewest scans and then largest size."""
    return reports.least_used_indexes(Exports(spark, source_dir).index_usage, schema)


def unused_index_space(
    spark: SparkSession, source_dir: str, *, schema: str = "public"
) -> DataFrame:
    """Rank databases by the total size of their unused indexes."""
    return reports.unused_index_space(Exports(spark, source_dir).index_usage, schema)


def long_running_sessions(
    spark: SparkSession,
    source_dir: str,
    *,
    slow_micros: int = reports.SLOW_MICROS,
    exclude: str = reports.MONITOR_STATEMENT,
) -> DataFrame:
    """List the sessions that were running a slow statement when sampled."""
    slow_samples = reports.filter_slow_samples(
        Exports(spark, source_dir).session_activity, slow_micros, exclude
    )
    return reports.long_running_sessions(slow_samples)


def slowest_statements(
    spark: SparkSession, source_dir: str, *, k: int = 5
) -> DataFrame:
    """List the slow statements with the highest total observed execution time."""
    slow_samples = reports.filter_slow_samples(
        Exports(spark, source_dir).session_activity
    )
    return reports.slowest_statements(slow_samples, k)
