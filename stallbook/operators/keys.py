"""Generate dense, deterministic surrogate keys without moving a table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.literals import integer_array
from stallbook.operators.slices import SLICE_ID, assign_range_slices
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction

LAST_KEY = "last_key"


def assign_keys(
    df: DataFrame, key_column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Assign sequential keys from ``start`` in ``order_by`` order. Its last column must be unique.

    Each range slice is numbered in its own task, then offset by the row counts of the preceding
    slices. Keys depend only on the data, so a retried task produces the same keys. The result is
    sorted across and within partitions, so writing it produces a clustered table.
    """
    *leading_columns, row_id = order_by
    slices = assign_range_slices(
        df, [], [F.col(column) for column in leading_columns], row_id
    )
    slice_sizes = (
        dict(slices.rows.groupBy(SLICE_ID).count().collect())
        if slices.count > 1
        else {}
    )
    slice_offsets = accumulate(
        (slice_sizes.get(slice_id, 0) for slice_id in range(slices.count)),
        initial=start,
    )
    surrogate_key = (
        F.get(integer_array(slice_offsets), F.col(SLICE_ID)) + _position_in_partition()
    )
    sorted_df = slices.one_per_task().sortWithinPartitions(*order_by)
    return sorted_df.select(surrogate_key.alias(key_column), *df.columns)


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the maximum key, or 0 if there are no positive keys."""
    return df.agg(F.greatest(F.max(key_column), F.lit(0))).first()[0]


def append_with_surrogate_keys(
    txn: WarehouseTransaction, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows with surrogate keys above all previous ones, and return them as stored.

    The last key is committed with the rows, so the next append need not scan the table for it.
    """
    txn.create(table)
    last_key = txn.note(table, LAST_KEY)
    if last_key is None:
        last_key = get_max_key(txn.read(table), table.key)
    appended_df = txn.append(
        table, assign_keys(df, table.key, order_by, start=last_key + 1)
    )
    txn.set_note(table, LAST_KEY, last_key + appended_df.count())
    return appended_df


def _position_in_partition() -> Column:
    """Return each row's zero-based position within its partition.

    Spark documents this as the lower 33 bits of ``monotonically_increasing_id``. Each partition
    here is one totally ordered slice, so the result is as deterministic as ``row_number`` but
    avoids a window buffering the whole slice.
    """
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
