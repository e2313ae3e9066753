"""Many-to-one joins that tolerate heavy skew, such as one key with a third of the rows.

The lookup table is broadcast if it is small enough. Otherwise, ``lookup`` salts the hot keys
and ``lookup_with_preaggregation`` aggregates each key's rows before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.literals import integer_array
from stallbook.operators.sizing import TaskSize, fits_broadcast, sample_by_hash

# Any key beyond this limit has under 1/256 of the rows and is left to Spark's adaptive skew join.
MAX_SALTED_KEYS = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    sized_like: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row, or a small bounded number, per join key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``rows`` that varies within a join key, usually the row ID. The
            salt is derived from it, so a retried task sends every row to the same partition.
        sized_like: A DataFrame at least as large as ``table``, used instead of it for the
            broadcast check. Spark estimates the size of a join as the product of its inputs.
        keys_like: A DataFrame that is cheaper to compute than ``rows`` and contains all its join
            keys and ``spread_by`` values, used instead of it to prefilter and detect skew.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table if sized_like is None else sized_like):
        return rows.join(F.broadcast(table), join_keys, how)

    keys_df = rows if keys_like is None else keys_like
    if how != "inner":
        table = prefilter_by_batch_keys(table, keys_df, *join_keys)
    column_types = dict(rows.dtypes)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(column_types[key]) for key in join_keys)
    )
    hot_key_buckets = _estimate_salt_buckets(keys_df, key_hash, spread_by)
    if not hot_key_buckets:
        return rows.join(table, join_keys, how)

    hashes, bucket_counts = (
        integer_array(values)
        for values in (hot_key_buckets.keys(), hot_key_buckets.values())
    )
    num_buckets = F.when(
        key_hash.isin(*hot_key_buckets),
        F.map_from_arrays(hashes, bucket_counts)[key_hash],
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(spread_by), num_buckets))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_lookups(
    rows: DataFrame,
    tables_by_key: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Apply ``lookup`` for each join key and lookup table in ``tables_by_key``."""
    joined_df = rows
    for key, table in tables_by_key.items():
        joined_df = lookup(
            joined_df, table, key, how, spread_by=spread_by, keys_like=rows
        )
    return joined_df


def lookup_with_preaggregation(
    rows: DataFrame, table: DataFrame, on: str, amount_columns: Sequence[str]
) -> DataFrame:
    """Inner-join rows that will be summed downstream to a table with one row per join key.

    Rows that differ only in ``amount_columns`` may be returned already summed. This happens before
    a shuffle join, so that it moves subtotals instead of individual rows. If a key is still skewed,
    both sides are plain shuffles, which Spark's adaptive skew join can split.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on)
    return sum_amounts(rows, amount_columns).join(table, on)


def prefilter_by_batch_keys(
    table: DataFrame, batch_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Filter a large ``table`` to the batch's join keys, if those keys can be broadcast.

    A small batch can then be joined to a very large table without shuffling the whole table.
    """
    batch_keys_df = batch_df.select(*join_keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys_df):
        return table
    return table.join(F.broadcast(batch_keys_df), list(join_keys), "left_semi")


def sum_amounts(rows: DataFrame, amount_columns: Sequence[str]) -> DataFrame:
    """Sum ``amount_columns``, grouping by all other columns."""
    group_columns = [column for column in rows.columns if column not in amount_columns]
    return rows.groupBy(*group_columns).agg(
        *(F.sum(column).alias(column) for column in amount_columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _estimate_salt_buckets(
    rows: DataFrame, key_hash: Column, spread_by: str
) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt buckets."""
    task_size = TaskSize.of(rows.sparkSession)
    if not task_size.worth_splitting(rows):
        return {}
    sample_df = sample_by_hash(rows, F.col(spread_by), task_size.sample_one_in).select(
        key_hash.alias("key")
    )
    top_key_counts = (
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_SALTED_KEYS + 1)
    )
    estimated_counts = {
        key: count * task_size.sample_one_in for key, count in top_key_counts
    }
    rows_per_task = task_size.rows_for(estimated_counts.pop(None, 0))
    return {
        key: ceil(2 * count / rows_per_task)
        for key, count in estimated_counts.items()
        if count > rows_per_task
    }
