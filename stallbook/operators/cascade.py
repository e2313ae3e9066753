"""Cascading deletes across tables related by foreign keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.constraints import TableReader
from stallbook.operators.joins import lookup, union_all
from stallbook.sources.schema import Table
from stallbook.sources.scratch import pinned


@dataclass(frozen=True)
class CascadeDeleteResult:
    """Remaining rows per table and a ``(table_name, row_id, cause_id)`` entry per deleted row."""

    remaining: dict[Table, DataFrame]
    removed: DataFrame


def cascade_delete(
    tables: Sequence[Table], read_table: TableReader, ids: DataFrame
) -> CascadeDeleteResult:
    """Delete ``ids`` (a single-column DataFrame) from the first table and cascade to the rest.

    Each dependent table must have exactly one cascading foreign key to an earlier table.
    Deleted IDs are materialized at each step so that, when there are few of them, large tables
    can be filtered without a shuffle.
    """
    root_table, *dependents = tables
    requested_ids = (
        ids.toDF("row_id").dropna().distinct().withColumn("cause_id", F.col("row_id"))
    )
    remaining, removed = {}, {}

    def delete_rows(table: Table, join_key: str, delete_keys: DataFrame) -> None:
        df = read_table(table.name)
        delete_keys = delete_keys.withColumnRenamed("row_id", join_key)
        remaining[table] = lookup(
            df, delete_keys, join_key, "left_anti", spread_by=table.key
        )
        matched_df = lookup(df, delete_keys, join_key, spread_by=table.key)
        removed[table.name] = pinned(
            matched_df.select(F.col(table.key).alias("row_id"), "cause_id")
        )

    delete_rows(root_table, root_table.key, pinned(requested_ids))
    for table in dependents:
        (foreign_key,) = (
            field
            for field in table.fields
            if field.refers_to and field.refers_to.cascade
        )
        delete_rows(table, foreign_key.name, removed[foreign_key.refers_to.table])
    deletion_log = union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in removed.items()
    )
    return CascadeDeleteResult(remaining, deletion_log)
