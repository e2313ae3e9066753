"""Window functions for skewed groups that are too large for a single task.

Each function is computed within range slices (see ``slices``) and then corrected using aggregates
from the group's other slices. Only groups that span a slice boundary need a correction, so there
are fewer than ``2 * MAX_SLICES`` correction rows regardless of data size, and they are broadcast.
Inputs too small to benefit from slicing use a standard window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.slices import SLICE_ID, assign_range_slices


def nulls_last(column: str) -> list[Column]:
    """Return ``OrderedGroups`` sort keys that order ``column`` ascending with nulls last."""
    return [F.col(column).isNull(), F.col(column)]


def get_top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per
    group, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


class OrderedGroups:
    """Window functions over groups sorted by ``order_by``, with unique ``id_col`` as tiebreaker.

    Sorting is ascending with nulls first. Negate a numeric column to sort descending, or use
    ``nulls_last`` to put nulls last. Each window function returns the input with columns added.
    """

    def __init__(
        self,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[Column],
        id_col: str,
    ):
        slices = assign_range_slices(df, group_by, order_by, id_col)
        self._is_sliced = slices.count > 1
        self._columns = df.columns
        self._order = list(order_by)
        self._total_order = [*order_by, F.col(id_col)]
        self._group = list(group_by)
        self._piece = [SLICE_ID, *group_by] if self._is_sliced else self._group
        self._rows = slices.one_per_task() if self._is_sliced else df
        self._cut_rows = slices.cut_rows
        self._within = Window.partitionBy(*self._piece).orderBy(*self._total_order)
        self._across = Window.partitionBy(*group_by).orderBy(SLICE_ID)
        self._earlier = self._across.rowsBetween(Window.unboundedPreceding, -1)

    def row_number(self, output_col: str) -> DataFrame:
        """Number each group's rows from 1."""
        return self._accumulate(
            F.row_number().over(self._within).cast("bigint"), F.lit(1), output_col
        )

    def running_sum(self, value: Column, output_col: str) -> DataFrame:
        """Add each group's running sum of ``value`` through the current row, treating null as 0."""
        value = F.zeroifnull(value)
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._accumulate(F.sum(value).over(running_window), value, output_col)

    def ranks(self, rank_col: str, dense_rank_col: str) -> DataFrame:
        """Add rank and dense rank by ``order_by`` only; ties share both, even across slices."""
        rank_window = Window.partitionBy(*self._piece).orderBy(*self._order)
        ranked = self._rows.withColumns(
            {
                rank_col: F.rank().over(rank_window).cast("bigint"),
                dense_rank_col: F.dense_rank().over(rank_window).cast("bigint"),
            }
        )
        if not self._is_sliced:
            return ranked

        tie_counts = self._cut_rows.groupBy(
            *self._piece, F.struct(*self._order).alias("_tie")
        ).count()
        slice_stats = tie_counts.groupBy(*self._piece).agg(
            F.sum("count").alias("_rows"),
            F.count("*").alias("_ties"),
            F.min("_tie").alias("_first"),
            F.max("_tie").alias("_last"),
            F.max_by("count", "_tie").alias("_last_rows"),
        )
        last_key_window = Window.partitionBy(*self._group, "_last").orderBy(SLICE_ID)
        slice_stats = slice_stats.withColumns(
            {
                "_continues": F.lag("_last")
                .over(self._across)
                .eqNullSafe(F.col("_first")),
                "_last_rows": F.sum("_last_rows").over(last_key_window),
            }
        )
        double_counted_ties = F.count_if("_continues").over(self._across)
        preceding_tied_rows = F.when(
            F.col("_continues"), F.lag("_last_rows").over(self._across)
        )
        corrections = slice_stats.select(
            *self._piece,
            F.sum("_rows").over(self._earlier).alias("_rows_before"),
            (F.sum("_ties").over(self._earlier) - double_counted_ties).alias(
                "_ties_before"
            ),
            preceding_tied_rows.alias("_tied_before"),
        )
        tie_offset = F.zeroifnull(F.when(F.col(rank_col) == 1, F.col("_tied_before")))
        return self._correct(
            ranked,
            corrections,
            {
                rank_col: F.col(rank_col) + F.zeroifnull("_rows_before") - tie_offset,
                dense_rank_col: F.col(dense_rank_col) + F.zeroifnull("_ties_before"),
            },
        )

    def neighbors(self, value: Column, lag_col: str, lead_col: str) -> DataFrame:
        """Add ``value`` from the previous and next rows, or null at the group boundaries."""
        # Wrap the value in a struct to distinguish a null value from a missing neighbor.
        wrapped = F.struct(value.alias("value"))
        neighbors_df = self._rows.withColumns(
            {
                lag_col: F.lag(wrapped).over(self._within),
                lead_col: F.lead(wrapped).over(self._within),
            }
        )
        if not self._is_sliced:
            return neighbors_df.withColumns(
                {name: F.col(name)["value"] for name in (lag_col, lead_col)}
            )

        sort_key = F.struct(*self._total_order)
        boundary_values = self._cut_rows.groupBy(*self._piece).agg(
            F.min_by(wrapped, sort_key).alias("_first"),
            F.max_by(wrapped, sort_key).alias("_last"),
        )
        corrections = boundary_values.select(
            *self._piece,
            F.lag("_last").over(self._across).alias("_before"),
            F.lead("_first").over(self._across).alias("_after"),
        )
        return self._correct(
            neighbors_df,
            corrections,
            {
                lag_col: F.coalesce(lag_col, "_before")["value"],
                lead_col: F.coalesce(lead_col, "_after")["value"],
            },
        )

    def moving_average(
        self, value: Column, window_size: int, output_col: str
    ) -> DataFrame:
        """Average non-null values over the current row and up to ``window_size - 1`` prior rows."""
        value = value.cast("double")
        frame = self._within.rowsBetween(1 - window_size, Window.currentRow)
        if not self._is_sliced:
            return self._rows.withColumn(output_col, F.avg(value).over(frame))

        partial_df = self._rows.withColumns(
            {
                "_sum": F.sum(value).over(frame),
                "_count": F.count(value).over(frame),
                "_lacking": window_size - F.count("*").over(frame),
            }
        )
        descending_order = [key.desc() for key in self._total_order]
        last_rows = get_top_k_per_group(
            self._cut_rows, self._piece, descending_order, window_size, "_age"
        )
        tail_entry = F.struct(-F.col(SLICE_ID), "_age", value.alias("value"))
        tails = last_rows.groupBy(*self._piece).agg(
            F.collect_list(tail_entry).alias("_tail")
        )
        preceding_tails = F.collect_list("_tail").over(
            self._across.rowsBetween(-window_size, -1)
        )
        corrections = tails.select(
            *self._piece,
            F.sort_array(F.flatten(preceding_tails))["value"].alias("_before"),
        )
        lookback_values = F.array_compact(F.slice("_before", 1, F.col("_lacking")))
        lookback_sum = F.aggregate(lookback_values, F.lit(0.0), lambda acc, x: acc + x)
        mean = F.try_divide(
            F.zeroifnull("_sum") + F.zeroifnull(lookback_sum),
            F.col("_count") + F.zeroifnull(F.array_size(lookback_values)),
        )
        return self._correct(partial_df, corrections, {output_col: mean})

    def in_order(self, result_df: DataFrame) -> DataFrame:
        """Sort a window result by group and sort keys. Sliced input needs no extra shuffle."""
        sort = result_df.sortWithinPartitions if self._is_sliced else result_df.orderBy
        return sort(*self._group, *self._total_order)

    def _accumulate(
        self, slice_running_total: Column, value: Column, output_col: str
    ) -> DataFrame:
        partial_df = self._rows.withColumn(output_col, slice_running_total)
        if not self._is_sliced:
            return partial_df
        slice_totals = self._cut_rows.groupBy(*self._piece).agg(
            F.sum(value).alias("_total")
        )
        corrections = slice_totals.select(
            *self._piece, F.sum("_total").over(self._earlier).alias("_before")
        )
        total = (F.col(output_col) + F.zeroifnull("_before")).cast(
            partial_df.schema[output_col].dataType
        )
        return self._correct(partial_df, corrections, {output_col: total})

    def _correct(
        self,
        partial_df: DataFrame,
        corrections: DataFrame,
        output_exprs: dict[str, Column],
    ) -> DataFrame:
        # Struct fields compare null-safely, so groups with a null key still match their correction.
        join_key = F.struct(*self._piece)
        corrections = corrections.withColumn("_piece", join_key).drop(*self._piece)
        return (
            partial_df.withColumn("_piece", join_key)
            .join(F.broadcast(corrections), "_piece", "left")
            .select(
                *self._columns,
                *(expr.alias(name) for name, expr in output_exprs.items()),
            )
        )
