"""Traverse a parent-child hierarchy of any depth, handling cycles and missing parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup
from stallbook.sources.scratch import pinned


def build_ancestor_paths(nodes_df: DataFrame) -> DataFrame:
    """Return the ancestor path ``(id, ids, names, rooted)`` of each node ``(id, name, parent_id)``.

    ``ids`` and ``names`` start with the node itself and list each ancestor once. ``rooted`` is
    true if the path ends at a root node rather than in a cycle or at a missing parent.

    Uses pointer doubling: each iteration extends an incomplete path with the entire path of its
    next ancestor, so a tree of depth d takes about log2(d) iterations.
    """
    paths_df = nodes_df.select(
        "id",
        F.array(F.struct("id", "name")).alias("way"),
        F.col("parent_id").alias("next_id"),
        F.col("parent_id").isNull().alias("rooted"),
    )
    while not paths_df.filter(F.col("next_id").isNotNull()).isEmpty():
        paths_df = pinned(_double_ancestor_paths(paths_df))
    return paths_df.select(
        "id", F.col("way.id").alias("ids"), F.col("way.name").alias("names"), "rooted"
    )


def build_closure_table(nodes_df: DataFrame) -> DataFrame:
    """Return ``(top_id, member_id)`` rows pairing each node with itself and its descendants."""
    return build_ancestor_paths(nodes_df).select(
        F.explode("ids").alias("top_id"), F.col("id").alias("member_id")
    )


def _double_ancestor_paths(paths_df: DataFrame) -> DataFrame:
    next_paths_df = paths_df.select(
        F.col("id").alias("next_id"),
        F.struct("way", "next_id", "rooted").alias("onward"),
    )
    incomplete_df = paths_df.filter(F.col("next_id").isNotNull())
    extended_path = F.coalesce(F.array_union("way", "onward.way"), "way")
    next_id = F.col("onward.next_id")
    extended_df = lookup(
        incomplete_df, next_paths_df, "next_id", "left", spread_by="id"
    ).select(
        "id",
        extended_path.alias("way"),
        F.when(~F.array_contains(extended_path["id"], next_id), next_id).alias(
            "next_id"
        ),
        F.coalesce("onward.rooted", F.lit(False)).alias("rooted"),
    )
    return paths_df.filter(F.col("next_id").isNull()).unionByName(extended_df)
