"""Cluster, partition and sort data so that Parquet reads can skip files in place of an index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cluster_by_range(
    df: DataFrame, order_by: Sequence[Column | str], row_id: str
) -> DataFrame:
    """Range-partition by ``order_by`` and sort within partitions before a write.

    Each file then covers a narrow range of the leading column, so lookups can skip files using
    min/max statistics. ``row_id`` breaks ties, so that a hot value is split across several files.
    """
    return df.repartitionByRange(*order_by, row_id).sortWithinPartitions(
        *order_by, row_id
    )


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows so that each table partition is written as a few evenly sized files."""
    return df.hint("rebalance", partition_column)


def sort_with_tiebreaker(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows that are read directly from files and have no key to break ties.

    Scan position acts as the tiebreaker, so a heavily repeated value is split across many tasks.
    """
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    return indexed_df.orderBy(*order_by, "_place").drop("_place")
