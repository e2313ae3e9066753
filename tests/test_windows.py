"""Test sliced window functions and surrogate keys against native Spark equivalents."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallbook.operators.keys import assign_keys
from stallbook.operators.slices import MAX_SLICES, SLICE_ID, assign_range_slices
from stallbook.operators.windows import OrderedGroups, nulls_last, get_top_k_per_group
from stallbook.sources.scratch import pinned
from tests.support import (
    get_final_plan,
    large_table_settings,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with a hot key, a null key, small groups, and many ties and nulls."""
    choice = random.Random(5).choice
    timestamps = [
        None,
        *(datetime(2026, 1, 1) + timedelta(microseconds=n) for n in range(4)),
    ]
    data = [
        (
            n,
            choice(["hot"] * 8 + [None, None, *"abcdef"]),
            choice(timestamps),
            choice([None, 1, 1, 1, 2, n]),
        )
        for n in range(240)
    ]
    return pinned(
        spark.createDataFrame(data, "id long, team string, at timestamp_ntz, v int")
    )


@pytest.fixture(params=[2, 25, 10**6], ids=["tiny_slices", "slices", "whole_groups"])
def by_time(request, spark, rows):
    with settings(spark, large_table_settings(request.param)):
        yield OrderedGroups(rows, ["team"], nulls_last("at"), "id")


def reference_window():
    return Window.partitionBy("team").orderBy(F.asc_nulls_last("at"), "id")


def test_row_number(rows, by_time):
    expected_df = rows.withColumn("n", F.row_number().over(reference_window()))
    assert collect_sorted_rows(by_time.row_number("n")) == collect_sorted_rows(
        expected_df
    )


def test_running_sum(rows, by_time):
    expected_df = rows.withColumn(
        "s", F.zeroifnull(F.sum("v").over(reference_window()))
    )
    assert collect_sorted_rows(
        by_time.running_sum(F.col("v"), "s")
    ) == collect_sorted_rows(expected_df)


def test_ties_share_rank_across_slices(rows, by_time):
    rank_window = Window.partitionBy("team").orderBy(F.asc_nulls_last("at"))
    expected_df = rows.withColumns(
        {"r": F.rank().over(rank_window), "d": F.dense_rank().over(rank_window)}
    )
    assert collect_sorted_rows(by_time.ranks("r", "d")) == collect_sorted_rows(
        expected_df
    )


def test_neighbors_match_lag_and_lead(rows, by_time):
    window = reference_window()
    expected_df = rows.withColumns(
        {"a": F.lag("v").over(window), "b": F.lead("v").over(window)}
    )
    assert collect_sorted_rows(
        by_time.neighbors(F.col("v"), "a", "b")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("length", [1, 3, 7])
def test_moving_average_spans_multiple_slices(rows, by_time, length):
    expected_df = rows.withColumn(
        "m", F.avg("v").over(reference_window().rowsBetween(1 - length, 0))
    )
    assert collect_sorted_rows(
        by_time.moving_average(F.col("v"), length, "m")
    ) == collect_sorted_rows(expected_df)


def test_in_order_sorts_by_group_and_sort_keys(rows, by_time):
    actual_df = by_time.in_order(by_time.row_number("n")).select("id")
    assert (
        actual_df.collect()
        == rows.orderBy("team", *nulls_last("at"), "id").select("id").collect()
    )


def test_skewed_group_with_ties_is_split_into_balanced_slices(spark):
    is_hot_key = F.col("id") % 3 == 0
    skewed_df = pinned(
        spark.range(60_000).withColumn(
            "team", F.when(is_hot_key, 0).otherwise(F.col("id"))
        )
    )
    with settings(spark, large_table_settings(2048)):
        slices = assign_range_slices(skewed_df, ["team"], [F.lit(1)], "id")
    partition_counts = (
        slices.one_per_task()
        .groupBy(F.spark_partition_id(), SLICE_ID)
        .count()
        .collect()
    )
    assert len(partition_counts) == slices.count
    assert max(row["count"] for row in partition_counts) < 1.25 * 2048


def test_query_plan_supports_max_slices(spark):
    df = pinned(spark.range(2 * MAX_SLICES).withColumn("team", F.col("id") % 3))
    with settings(spark, large_table_settings(1)):
        numbered_df = OrderedGroups(df, ["team"], [], "id").row_number("n")
        assert (
            f"), {MAX_SLICES})"
            in numbered_df._jdf.queryExecution().executedPlan().toString()
        )


def test_large_input_uses_lower_sample_fraction(spark, rows, large_plan, monkeypatch):
    monkeypatch.setattr("stallbook.operators.slices.MAX_SAMPLE_ROWS", 40)
    monkeypatch.setattr("stallbook.operators.slices.MAX_SLICES", 4)
    assert 1 < assign_range_slices(rows, [], [], "id").count <= 4
    keyed_df = assign_keys(rows, "key", ["id"])
    assert collect_sorted_rows(keyed_df, "key", "id") == [
        (n + 1, n) for n in range(240)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_keys_are_consecutive_in_sort_order(rows, either_plan, partitions):
    keyed_df = assign_keys(
        rows.repartition(partitions), "key", ["team", "at", "id"], start=2**40
    )
    sorted_ids = [row.id for row in rows.orderBy("team", "at", "id").collect()]
    assert collect_sorted_rows(keyed_df, "key", "id") == list(
        enumerate(sorted_ids, start=2**40)
    )


def test_keys_are_stable_across_downstream_transformations(rows, either_plan):
    keyed_df = assign_keys(rows, "key", ["at", "id"])
    keys_by_id = dict(collect_sorted_rows(keyed_df, "id", "key"))
    subset_df = keyed_df.filter("id > 200").join(rows.select("id"), "id").orderBy("v")
    assert dict(collect_sorted_rows(subset_df, "id", "key")) == {
        n: keys_by_id[n] for n in range(201, 240)
    }
    assert collect_sorted_rows(
        keyed_df.union(keyed_df).distinct(), "id", "key"
    ) == sorted(keys_by_id.items())


def test_top_k_per_group_limits_rows_before_shuffle(rows):
    top_k_df = get_top_k_per_group(rows, ["team"], [F.desc("id")], 2, "place")
    assert top_k_df.count() == 16
    assert "row_number(), 2, Partial" in get_final_plan(top_k_df)
