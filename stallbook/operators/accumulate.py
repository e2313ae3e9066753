"""Incrementally update stored aggregates without a full recomputation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.layout import repartition_for_write
from stallbook.sources.schema import Table
from stallbook.sources.scratch import pinned
from stallbook.sources.warehouse import WarehouseTransaction


def upsert_increments(
    txn: WarehouseTransaction,
    table: Table,
    increments: DataFrame,
    sum_columns: Collection[str],
) -> DataFrame:
    """Add ``increments`` (one row per key) to the ``sum_columns`` of a table partitioned by period.

    Other columns are overwritten with the incoming values. Only affected partitions are read
    and rewritten. Return the updated contents of those partitions.
    """
    (key_columns,) = table.unique
    partition_column = table.partition_by
    if table not in txn:
        return txn.replace(table, repartition_for_write(increments, partition_column))

    increments = pinned(table.typed(increments))
    affected_partitions = increments.agg(F.collect_set(partition_column)).first()[0]
    existing_df = txn.read(table).filter(
        F.col(partition_column).isin(affected_partitions)
    )
    combined_df = existing_df.withColumn("_new", F.lit(False)).union(
        increments.withColumn("_new", F.lit(True))
    )
    merged = combined_df.groupBy(*key_columns).agg(
        *(
            (
                F.sum(column) if column in sum_columns else F.max_by(column, "_new")
            ).alias(column)
            for column in table.columns
            if column not in key_columns
        )
    )
    return txn.replace_partitions(
        table, repartition_for_write(merged, partition_column), affected_partitions
    )
