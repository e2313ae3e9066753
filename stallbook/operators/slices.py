"""Range-partition ordered rows into consecutive slices, each sized for about one task.

A window sends a whole group to one task, which does not scale when one store has a third of all
products. Slice bounds are sampled regardless of group boundaries, so a hot group spans many
slices and small groups share one. The bounds are literals in the query plan, so a row gets the
same slice on every evaluation and retry, and no checkpoint is needed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.literals import is_in
from stallbook.operators.sizing import (
    SAMPLES_PER_TASK,
    TaskSize,
    estimate_input_bytes,
    sample_by_hash,
)

SLICE_ID = "_slice"
MAX_SLICES = 32768
MAX_SAMPLE_ROWS = MAX_SLICES * SAMPLES_PER_TASK

# Bounds are serialized as JSON to support any type. A rounded value would still be a valid bound.
_FULL_PRECISION = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RangeSlices:
    """Rows tagged with a ``SLICE_ID`` in ``[0, count)`` that increases with their sort order.

    ``cut_rows`` holds the rows of groups that may span several slices, one group per range bound.
    """

    rows: DataFrame
    count: int
    cut_rows: DataFrame

    def one_per_task(self) -> DataFrame:
        """Repartition the rows so that slice n becomes partition n."""
        return self.rows.repartitionById(self.count, SLICE_ID)


def assign_range_slices(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column], row_id: str
) -> RangeSlices:
    """Slice by ``group_columns``, ``order_by`` and the unique ``row_id``, ascending, nulls first."""
    task_size = TaskSize.of(df.sparkSession)
    if not task_size.worth_splitting(df):
        single_slice_df = df.withColumn(SLICE_ID, F.lit(0))
        return RangeSlices(single_slice_df, 1, single_slice_df.limit(0))

    sort_columns = [*map(F.col, group_columns), *order_by, F.col(row_id)]
    sort_key = F.struct(
        *(column.alias(f"p{i}") for i, column in enumerate(sort_columns))
    )
    keyed_df = df.withColumn("_position", sort_key)
    sort_key_type = dict(keyed_df.dtypes)["_position"]
    bound_json = F.to_json("cut", _FULL_PRECISION)
    parsed_bound = F.from_json(bound_json, sort_key_type, _FULL_PRECISION)
    bound_group_hash = _hash_columns(
        parsed_bound[f"p{i}"] for i in range(len(group_columns))
    )
    bounds = (
        _sample_range_bounds(keyed_df, row_id, task_size)
        .select(bound_json, bound_group_hash)
        .collect()
    )

    sliced_df = _with_slice_id(
        keyed_df, [bound for bound, _ in bounds], sort_key_type
    ).drop("_position")
    is_boundary_group = is_in("_group", {group_hash for _, group_hash in bounds})
    boundary_groups_df = (
        sliced_df.withColumn("_group", _hash_columns(group_columns))
        .filter(is_boundary_group)
        .drop("_group")
    )
    return RangeSlices(sliced_df, len(bounds) + 1, boundary_groups_df)


def _sample_range_bounds(
    keyed_df: DataFrame, row_id: str, task_size: TaskSize
) -> DataFrame:
    """Select fewer than ``MAX_SLICES`` evenly spaced, ascending bounds from a capped sample."""
    sample_one_in = task_size.sample_one_in
    if estimate_input_bytes(keyed_df) > MAX_SAMPLE_ROWS * sample_one_in:
        sample_one_in *= max(
            1,
            ceil(
                sample_by_hash(keyed_df, F.col(row_id), sample_one_in).count()
                / MAX_SAMPLE_ROWS
            ),
        )
    sample_df = (
        sample_by_hash(keyed_df, F.col(row_id), sample_one_in)
        .limit(2 * MAX_SAMPLE_ROWS)
        .agg(F.sort_array(F.collect_list("_position")).alias("positions"))
    )
    sample_size = F.size("positions")
    task_waves = F.ceil(
        sample_size * (sample_one_in / (task_size.parallelism * task_size.most_rows))
    )
    num_slices = F.least(
        F.greatest(task_waves, F.lit(1)) * task_size.parallelism, F.lit(MAX_SLICES)
    )
    step = F.greatest(
        F.ceil(sample_size / num_slices), F.lit(task_size.fewest_rows // sample_one_in)
    )
    bounds = F.filter("positions", lambda _, index: (index > 0) & (index % step == 0))
    return sample_df.select(F.explode(bounds).alias("cut"))


def _with_slice_id(
    keyed_df: DataFrame, bounds: list[str], sort_key_type: str
) -> DataFrame:
    """Add ``SLICE_ID``, the number of bounds at or below each row's sort key, by binary search.

    Each step is a projection, so it benefits from code generation, and computes the next bit of
    the slice ID from one level of the search tree.
    """
    keyed_df = keyed_df.withColumn("_node", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        level_json = "[" + ",".join(bounds[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
        level_bounds = F.from_json(
            F.lit(level_json), f"array<{sort_key_type}>", _FULL_PRECISION
        )
        at_or_above_bound = F.get(level_bounds, "_node") <= F.col("_position")
        keyed_df = keyed_df.withColumn(
            "_node", 2 * F.col("_node") + F.when(at_or_above_bound, 1).otherwise(0)
        )
    # When tracing a join key to its source, the optimizer would inline each step into the next,
    # doubling the expression size every time. A generator (explode) acts as a barrier.
    return keyed_df.withColumn(SLICE_ID, F.explode(F.array("_node"))).drop("_node")


def _hash_columns(columns: Iterable[Column | str]) -> Column:
    return F.xxhash64(F.lit(0), *columns)
