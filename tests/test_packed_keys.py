"""Tests for surrogate key and ID lookups that avoid shuffling the input rows."""

import random

import pytest
from pyspark.sql import functions as F

from stallbook.operators.merge import find_new_rows_by_bitmap
from stallbook.operators.packed_keys import PackedKeys
from stallbook.sources.scratch import pinned
from tests.support import get_final_plan, collect_sorted_rows, settings


@pytest.fixture
def small_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        yield


@pytest.fixture
def pairs():
    """Return (id, key) pairs: a null ID, sorted IDs with gaps and extremes, then unsorted IDs."""
    rng = random.Random(1)
    ids = rng.sample(range(-300, 300), 500)
    sorted_ids = sorted([*ids[:400], *range(640, 800), -(2**63), 2**63 - 1])
    return [
        (natural_id, key)
        for key, natural_id in enumerate([None, *sorted_ids, *ids[400:]], 1)
    ]


def make_packed_keys(spark, pairs: list[tuple]) -> PackedKeys:
    return PackedKeys.of(
        spark.createDataFrame(pairs, "id bigint, key bigint"), "id", "key"
    )


def test_with_keys_maps_ids_to_surrogate_keys(spark, pairs):
    key_by_id = {natural_id: key for natural_id, key in pairs if natural_id is not None}
    lookup_ids = {None, *key_by_id, *range(-400, 900)}
    rows = (
        make_packed_keys(spark, pairs)
        .with_keys(spark.createDataFrame(zip(lookup_ids), "id bigint"))
        .collect()
    )
    assert len(rows) == len(lookup_ids)
    assert dict(rows) == {
        natural_id: key_by_id.get(natural_id) for natural_id in lookup_ids
    }


def test_keys_are_packed_only_when_result_is_small_enough_to_broadcast(
    spark, small_broadcasts
):
    keys_df = spark.range(1, 20_000).toDF("key")
    dense_df = pinned(keys_df.withColumn("id", 2 * F.col("key")))
    sparse_df = pinned(keys_df.withColumn("id", F.xxhash64("key")))
    keyed_df = PackedKeys.if_useful(dense_df, dense_df, "id", "key").with_keys(
        dense_df.select("id")
    )
    assert "ShuffleQueryStage" not in get_final_plan(keyed_df)
    assert PackedKeys.if_useful(sparse_df, sparse_df, "id", "key") is None


def test_with_ids_maps_surrogate_keys_to_ids(spark, pairs):
    id_by_key = {key: natural_id for natural_id, key in pairs}
    lookup_keys = [None, *range(-70, 800)]
    rows = (
        make_packed_keys(spark, pairs)
        .with_ids(spark.createDataFrame(zip(lookup_keys), "key bigint"))
        .collect()
    )
    assert len(rows) == len(lookup_keys)
    assert dict(rows) == {key: id_by_key.get(key) for key in lookup_keys}


def test_batch_overlapping_large_table_is_not_shuffled(spark, small_broadcasts):
    target_df = pinned(spark.range(-10_000, 30_000).filter("id % 1000 != 0"))
    edge_cases_df = spark.createDataFrame(zip([-(2**63), 2**63 - 1, None]), "id bigint")
    new_rows_df = find_new_rows_by_bitmap(
        pinned(spark.range(-5_000, 30_100).union(edge_cases_df)), target_df, "id"
    )
    expected = [
        -(2**63),
        *range(-5_000, 30_000, 1000),
        *range(30_000, 30_100),
        2**63 - 1,
        None,
    ]
    assert collect_sorted_rows(new_rows_df) == list(zip(expected))
    assert "ShuffleQueryStage" not in get_final_plan(new_rows_df)
