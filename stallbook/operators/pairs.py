"""Generate pairs within groups, splitting large groups into tiles to avoid task skew."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup
from stallbook.operators.sizing import SAMPLES_PER_TASK, TaskSize, sample_by_hash
from stallbook.sources.scratch import pinned

TILE_ROWS = 256
# A task may emit this multiple of its input row limit, as pairs are aggregated on the fly.
PAIRS_PER_ROW = 4
MAX_TASKS = 100_000


def join_tiles(
    left: DataFrame, right: DataFrame, tile: Sequence[str], pairs: int
) -> DataFrame:
    """Join on the ``tile`` columns, with enough partitions for about ``pairs`` output rows.

    Adaptive query execution sizes partitions by join input and would coalesce small tiles into one
    task. It leaves an explicit partition count unchanged.
    """
    num_tasks = _estimate_task_count(left.sparkSession, pairs)
    left, right = (df.repartition(num_tasks, *tile) for df in (left, right))
    return left.join(right.hint("merge"), list(tile))


def anchored_pairs(
    members_df: DataFrame,
    group_key: str,
    member_key: str,
    anchor_flag: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each within-group pair that includes an anchor once, as ``(group_key, left, right)``.

    ``members_df`` has one row per ``group_key`` and ``member_key``, and a boolean ``anchor_flag``
    column. The ``left`` (always an anchor) and ``right`` structs hold all columns but the group key.

    The cost per group is anchors times members, so callers should rule out as many of both as
    possible. Groups that are still large are split into tiles of about ``tile_rows`` by
    ``tile_rows``, which are paired independently. Both sides of a tile share one shuffle.
    """
    members_df = members_df.dropna(subset=group_key)
    large_groups_df = pinned(
        _find_large_groups(members_df, group_key, member_key, anchor_flag, tile_rows)
    )
    num_tiles = large_groups_df.agg(
        F.sum(F.greatest("left_bands", F.lit(1)) * F.col("right_bands"))
    ).first()[0]
    member_struct = F.struct(*members_df.drop(group_key).columns)
    if num_tiles:
        tile_keys = [group_key, "tile"]
        num_tasks = _estimate_task_count(
            members_df.sparkSession, num_tiles * tile_rows**2
        )
        tiled_df = _assign_tiles(
            members_df, large_groups_df, group_key, member_key, anchor_flag
        ).repartition(num_tasks, *tile_keys)
    else:
        tile_keys = [group_key]
        side_flags = {"is_left": F.col(anchor_flag), "is_right": F.lit(True)}
        tiled_df = members_df.repartition(group_key).withColumns(side_flags)

    left_members, right_members = (
        F.collect_list(F.when(F.col(flag), member_struct))
        for flag in ("is_left", "is_right")
    )
    is_canonical_pair = ~F.col("right")[anchor_flag] | (
        F.col("left")[member_key] < F.col("right")[member_key]
    )
    return (
        tiled_df.groupBy(*tile_keys)
        .agg(left_members.alias("lefts"), right_members.alias("rights"))
        .select(group_key, F.explode("lefts").alias("left"), "rights")
        .select(group_key, "left", F.explode("rights").alias("right"))
        .filter(is_canonical_pair)
    )


def _estimate_task_count(spark: SparkSession, pairs: int) -> int:
    task_size = TaskSize.of(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_tasks = min(ceil(pairs / (PAIRS_PER_ROW * task_size.most_rows)), MAX_TASKS)
    return max(2 * task_size.parallelism, shuffle_partitions, required_tasks)


def _find_large_groups(
    members_df: DataFrame,
    group_key: str,
    member_key: str,
    anchor_flag: str,
    tile_rows: int,
) -> DataFrame:
    """Estimate from a sample which groups exceed one tile and how many bands each side needs."""
    sample_one_in = max(1, tile_rows // SAMPLES_PER_TASK)
    return (
        sample_by_hash(members_df, F.col(member_key), sample_one_in)
        .groupBy(group_key)
        .agg(
            F.ceil(F.count_if(anchor_flag) * sample_one_in / tile_rows).alias(
                "left_bands"
            ),
            F.ceil(F.count("*") * sample_one_in / tile_rows).alias("right_bands"),
        )
        .filter(F.col("right_bands") > 1)
    )


def _assign_tiles(
    df: DataFrame,
    large_groups_df: DataFrame,
    group_key: str,
    member_key: str,
    anchor_flag: str,
) -> DataFrame:
    """Replicate each row to every ``tile`` in its right band and, for anchors, its left band."""
    height, width = (
        F.greatest(f"{side}_bands", F.lit(1)) for side in ("left", "right")
    )
    left_band, right_band = (
        F.pmod(F.hash(member_key), num_bands) for num_bands in (height, width)
    )
    left_tiles = F.sequence(left_band * width, (left_band + 1) * width - 1)
    right_tiles = F.sequence(right_band, right_band + (height - 1) * width, width)
    anchor_tiles = F.array_union(left_tiles, right_tiles)
    tiles = F.when(F.col(anchor_flag) & (width > 1), anchor_tiles).otherwise(
        right_tiles
    )
    return (
        lookup(df, large_groups_df, group_key, "left", spread_by=member_key)
        .withColumn("tile", F.explode(tiles))
        .select(
            *df.columns,
            "tile",
            (F.col(anchor_flag) & (F.floor(F.col("tile") / width) == left_band)).alias(
                "is_left"
            ),
            (F.col("tile") % width == right_band).alias("is_right"),
        )
    )
