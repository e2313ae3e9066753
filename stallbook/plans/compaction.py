"""Compaction of the small files that appends and streaming writes leave in a warehouse."""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stallbook.mart.facts import FACT_SORT_COLUMNS
from stallbook.mart.tables import FACT_SALES
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse

TARGET_FILE_BYTES = 128 << 20
# Target sort size per task. Narrow rows take about ten times more space in memory than on disk.
SORT_BYTES = 384 << 20

_SORT_ORDERS = {FACT_SALES.name: FACT_SORT_COLUMNS}


def compact(
    warehouse: Warehouse, max_loads: int = 1, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact each partition, or unpartitioned table, whose file count can be at least halved.

    Those written by no more than ``max_loads`` loads are skipped. Row contents are unchanged, and
    all tables are committed atomically. The fact table's sort order is restored, and other tables
    are sorted by their leading columns. Files are made smaller than ``target_bytes`` when that
    allows their rows to be sorted in memory.
    Returns the names of the tables that were fully or partially rewritten.
    """
    with warehouse.change() as txn:
        table_names = list(txn.tables)
        return [
            name
            for name in table_names
            if _compact_table(txn, name, max_loads, target_bytes)
        ]


def _compact_table(
    txn: WarehouseTransaction, name: str, max_loads: int, target_bytes: int
) -> bool:
    metadata = txn.tables[name]
    if len(metadata.folders) <= max_loads:
        return False
    partition_stats = _find_partitions_to_compact(
        txn.files(name), max_loads, target_bytes
    ).collect()
    partitions = [stats.partition for stats in partition_stats]
    if not partitions:
        return False

    df = txn.read(name)
    table = replace(Table.like(name, df), partition_by=metadata.partition_by)
    sort_cols = table.columns[:2]
    if table.partition_by:
        df = df.filter(F.col(table.partition_by).isin(*partitions))
        sort_cols = _SORT_ORDERS.get(name, [table.partition_by, *sort_cols])
    num_tasks = _estimate_sort_tasks(df, partition_stats, target_bytes)
    # Include the row hash so that a skewed sort key can be split across multiple files.
    repartitioned_df = df.repartitionByRange(
        num_tasks, *sort_cols, F.xxhash64(*table.columns)
    )
    txn.replace_partitions(
        table, repartitioned_df.sortWithinPartitions(*sort_cols), partitions
    )
    return True


def _estimate_sort_tasks(
    df: DataFrame, partition_stats: list[Row], target_bytes: int
) -> int:
    """Estimate the tasks needed to sort ``df`` without spilling, capped to halve the file count."""
    disk_bytes = sum(stats.bytes for stats in partition_stats)
    # Each row takes 8 bytes per column, plus 32 bytes for its header and sort entry.
    memory_bytes = disk_bytes + df.count() * 8 * (len(df.columns) + 4)
    # A task writes an extra file for each partition that starts within its range.
    max_tasks = sum(stats.files for stats in partition_stats) // 2 - (
        len(partition_stats) - 1
    )
    return max(
        ceil(disk_bytes / target_bytes), min(ceil(memory_bytes / SORT_BYTES), max_tasks)
    )


def _find_partitions_to_compact(
    files: DataFrame, max_loads: int, target_bytes: int
) -> DataFrame:
    """Return each ``partition`` worth compacting, with its ``bytes`` and number of ``files``."""
    can_halve_files = F.count("*") >= 2 * F.ceil(F.sum("bytes") / target_bytes)
    needs_compaction = (F.count_distinct("load") > max_loads) & can_halve_files
    partition_stats = files.groupBy("partition").agg(
        needs_compaction.alias("is_crowded"),
        F.sum("bytes").alias("bytes"),
        F.count("*").alias("files"),
    )
    return partition_stats.filter("is_crowded").drop("is_crowded")
