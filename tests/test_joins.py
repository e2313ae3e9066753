"""Tests for correctness and skew handling in lookup joins and pair generation."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stallbook.operators.joins import sum_amounts, lookup, lookup_with_preaggregation
from stallbook.operators.pairs import anchored_pairs
from stallbook.operators.sizing import fits_broadcast
from stallbook.sources.scratch import pinned
from tests.support import (
    get_final_plan,
    large_table_settings,
    collect_sorted_rows,
    settings,
)

FIXED_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def many(spark):
    """Return skewed rows: a third with key 1, a third with null keys, and some unmatched keys."""
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 500 END")
    return pinned(spark.range(6000).withColumn("key", join_key))


@pytest.fixture(scope="module")
def one(spark):
    return pinned(
        spark.range(400).selectExpr("CAST(id AS int) AS key", "id * 10 AS label")
    )


def largest_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(many, one, either_plan, how):
    joined_df = lookup(many, one, "key", how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        many.join(one, "key", how)
    )


def test_lookup_mitigates_hot_and_null_key_skew_without_aqe(spark, many, one):
    with settings(spark, large_table_settings(200) | FIXED_SHUFFLE_CONF):
        assert largest_partition_fraction(many.join(one, "key", "left")) > 1 / 3
        assert (
            largest_partition_fraction(lookup(many, one, "key", "left", spread_by="id"))
            < 1 / 6
        )


def test_broadcast_requires_known_size_within_threshold(spark, many, one):
    assert "BroadcastHashJoin" in get_final_plan(
        lookup(many, one, "key", spread_by="id")
    )
    assert not fits_broadcast(spark.createDataFrame([(1,)], "key int"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert not fits_broadcast(one)


def test_lookup_preaggregates_before_shuffle_join(many, one, large_plan):
    joined_df = lookup_with_preaggregation(many, one, "key", ["id"])
    assert joined_df.filter("key = 1").count() == 1
    assert collect_sorted_rows(sum_amounts(joined_df, ["id"])) == collect_sorted_rows(
        sum_amounts(many.join(one, "key"), ["id"])
    )


def test_aqe_splits_skewed_partition_after_preaggregation(spark, one):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 1, id % 400) AS key", "id", "1 AS n"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, large_table_settings(200) | skew_conf):
        assert "skew=true" in get_final_plan(
            lookup_with_preaggregation(skewed_df, one, "key", ["n"])
        )


@pytest.mark.parametrize("tile_rows", [4, 1024])
def test_anchored_pairs_emits_each_pair_once(spark, either_plan, tile_rows):
    rows = [(n, 0 if n < 40 else n % 9, n % 4 == 0 and n % 9 != 3) for n in range(90)]
    members_df = pinned(
        spark.createDataFrame(rows, "id long, team long, anchor boolean")
    )
    pairs = anchored_pairs(members_df, "team", "id", "anchor", tile_rows).collect()
    assert sorted(sorted([row.left.id, row.right.id]) for row in pairs) == [
        [a, b]
        for (a, team_a, anchor_a), (b, team_b, anchor_b) in combinations(rows, 2)
        if team_a == team_b and (anchor_a or anchor_b)
    ]


@pytest.mark.parametrize("tuning", [{}, large_table_settings(200) | FIXED_SHUFFLE_CONF])
def test_anchored_pairs_distributes_large_group_across_partitions(spark, tuning):
    members_df = pinned(
        spark.range(400).selectExpr("id", "0 AS team", "true AS anchor").coalesce(1)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"} | tuning):
        assert (
            largest_partition_fraction(
                anchored_pairs(members_df, "team", "id", "anchor", 32)
            )
            < 1 / 6
        )
