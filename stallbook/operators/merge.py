"""Insert and upsert transformations that merge an incoming batch with existing rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.bits import bit_mask, block_index, has_bit
from stallbook.functions.dates import timestamp_ntz_literal
from stallbook.operators.joins import prefilter_by_batch_keys
from stallbook.operators.keys import assign_keys, get_max_key
from stallbook.operators.sizing import fits_broadcast
from stallbook.sources.schema import Table
from stallbook.sources.scratch import pinned
from stallbook.sources.warehouse import WarehouseTransaction


def apply_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Add the columns of ``table`` that are missing from ``df``, except its primary key.

    Added columns take their declared default, or null. Nulls in existing columns are preserved.
    """
    return df.withColumns(
        {
            field.name: (
                timestamp_ntz_literal(run_time)
                if field.defaults_to_run_time
                else F.lit(field.default).cast(field.type)
            )
            for field in table.fields[1:]
            if field.name not in df.columns
        }
    )


def get_first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, aggregating before the shuffle."""
    payload = F.struct(*df.drop(key).columns)
    return (
        df.groupBy(key)
        .agg(F.min_by(payload, order_by).alias("rest"))
        .select(key, "rest.*")
    )


def get_last_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, aggregating before the shuffle."""
    payload = F.struct(*df.drop(key).columns)
    return (
        df.groupBy(key)
        .agg(F.max_by(payload, order_by).alias("rest"))
        .select(key, "rest.*")
    )


def prune_to_batch_key_range(
    existing_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Prune a large table to the rows that could match the batch's keys.

    New IDs tend to cluster above existing ones, so filtering on the batch's key range lets the
    scan skip most files.
    """
    if fits_broadcast(existing_df):
        return existing_df
    min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
    return prefilter_by_batch_keys(
        existing_df.filter(F.col(key).between(min_key, max_key)), batch_df, key
    )


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return batch rows whose key is null or not in ``existing_df``. Batch keys must be unique."""
    return batch_df.join(
        prune_to_batch_key_range(existing_df.select(key), batch_df, key),
        key,
        "left_anti",
    )


def find_new_rows_by_bitmap(
    batch_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Like ``find_new_rows``, for integer keys and a batch that may repeat most of a large table.

    The keys of both sides are compared as bitmap blocks. The batch is joined only to blocks that
    contain a new key, and is not shuffled as long as those blocks are few enough to broadcast.
    """
    existing_keys_df = existing_df.select(key)
    key_value = F.col(key)
    if fits_broadcast(existing_keys_df) or fits_broadcast(batch_df.select(key)):
        return find_new_rows(batch_df, existing_df, key)
    batch_bits_df, existing_bits_df = (
        df.select(
            block_index(key_value).alias("_block"), bit_mask(key_value).alias(name)
        )
        for name, df in (
            ("sent", batch_df),
            ("known", prune_to_batch_key_range(existing_keys_df, batch_df, key)),
        )
    )
    new_bits = F.bit_or("sent").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("known")))
    )
    new_blocks_df = pinned(
        batch_bits_df.unionByName(existing_bits_df, allowMissingColumns=True)
        .groupBy("_block")
        .agg(new_bits.alias("_new"))
        .filter(F.col("_new") != 0)
    )
    joined_df = batch_df.join(
        new_blocks_df, block_index(key_value) == F.col("_block"), "left"
    )
    return joined_df.filter(
        key_value.isNull() | has_bit(F.col("_new"), key_value)
    ).select(batch_df.columns)


def append_new_rows(
    txn: WarehouseTransaction, table_name: str, batch_df: DataFrame, key: str
) -> None:
    """Append the batch rows with new keys to ``table_name``, which uses the batch's schema."""
    table = Table.like(table_name, batch_df)
    txn.append(
        table,
        find_new_rows(batch_df, txn.read(table), key) if table in txn else batch_df,
    )


def update_matched_rows(
    existing_df: DataFrame, batch_df: DataFrame, key: str, update_columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``update_columns`` with the batch's values, including nulls, where keys match."""
    incoming_df = batch_df.select(key, F.struct(*update_columns).alias("_incoming"))
    is_matched = F.col("_incoming").isNotNull()
    updates = {
        column: F.when(is_matched, F.col("_incoming")[column]).otherwise(F.col(column))
        for column in update_columns
    }
    return (
        existing_df.join(incoming_df, key, "left")
        .withColumns(updates)
        .select(*existing_df.columns)
    )


def upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    update_columns: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Overwrite ``update_columns`` for matched keys and insert the rest. Batch keys must be unique.

    Existing rows keep their ``surrogate_key``, and new rows continue from the current maximum.
    """
    next_key = get_max_key(existing_df, surrogate_key) + 1
    inserts_df = assign_keys(
        find_new_rows(batch_df, existing_df, key), surrogate_key, [key], next_key
    )
    return update_matched_rows(existing_df, batch_df, key, update_columns).unionByName(
        inserts_df.select(*existing_df.columns)
    )
