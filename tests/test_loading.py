"""Tests for column defaults, inserts, upserts and constraint validation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stallbook.operators.constraints import (
    ConstraintViolation,
    find_violated_rules,
    count_broken_rows,
    require_valid,
)
from stallbook.operators.merge import (
    find_new_rows,
    apply_defaults,
    get_first_per_key,
    get_last_per_key,
    upsert,
)
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import CATEGORIES, PRODUCTS, STORES
from tests.support import get_final_plan, make_df, collect_sorted_rows, settings

NOON = datetime(2026, 9, 1, 12)


def make_product(product_id, **overrides):
    return {
        "id": product_id,
        "store_id": 1,
        "name": "kettle",
        "price": "1",
        **overrides,
    }


@pytest.fixture
def parents(spark):
    rows = [{"id": 1, "name": "only"}]
    return {
        "stores": make_df(spark, STORES, rows),
        "categories": make_df(spark, CATEGORIES, rows),
    }.get


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    input_df = spark.createDataFrame([("kettle", None)], "name string, status string")
    row = apply_defaults(input_df, PRODUCTS, NOON).first()
    assert (row.status, row.stock_quantity, row.sku, row.created_at) == (
        None,
        0,
        None,
        NOON,
    )
    assert "id" not in row


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 7, "b"), (1, 9, None)], "k int, n int, v string"
    )
    assert collect_sorted_rows(get_first_per_key(df, "k", "n")) == [(1, 5, None)]
    assert collect_sorted_rows(get_last_per_key(df, "k", "n")) == [(1, 9, None)]


def test_upsert_overwrites_only_listed_columns(spark, either_plan):
    target_df = spark.createDataFrame(
        [(1, 10, "old", "first"), (7, 20, "other", "first")],
        "sk long, id int, a string, b string",
    )
    batch_df = spark.createDataFrame(
        [(10, None, "later"), (5, "new", "later")], "id int, a string, b string"
    )
    assert collect_sorted_rows(upsert(target_df, batch_df, "id", ["a"], "sk")) == [
        (1, 10, None, "first"),
        (7, 20, "other", "first"),
        (8, 5, "new", "later"),
    ]


def test_find_new_rows_broadcasts_small_batch_to_filter_large_table(spark):
    target_df = pinned(spark.range(50_000))
    batch_df = pinned(
        spark.createDataFrame([(7,), (-1,), (None,)], "id long").coalesce(1)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        new_rows_df = find_new_rows(batch_df, target_df, "id")
        assert collect_sorted_rows(new_rows_df) == [(-1,), (None,)]
        assert "LeftSemi, BuildRight" in get_final_plan(new_rows_df)


@pytest.mark.parametrize(
    ("changes", "rule"),
    [
        ({"name": None}, "missing:name"),
        ({"name": "🎁" * 256}, "too_large:name"),
        ({"price": "-0.01"}, "too_low:price"),
        ({"status": "Active"}, "not_allowed:status"),
        ({"id": 1}, "duplicate:id"),
        ({"sku": "taken"}, "duplicate:sku"),
        ({"category_id": 2}, "unknown:category_id"),
    ],
)
def test_each_rule_is_enforced(spark, parents, changes, rule):
    products_df = make_df(
        spark, PRODUCTS, [make_product(1, sku="taken"), make_product(2, **changes)]
    )
    with pytest.raises(ConstraintViolation, match="products") as exc_info:
        require_valid(products_df, PRODUCTS, parents)
    assert exc_info.value.broken == [rule]


def test_nulls_boundary_values_and_adjacent_keys_are_valid(spark, parents):
    ids = [-(2**63), -64, -1, 0, 1, 32, 63, 64, 2**32, 2**63 - 1]
    products_df = make_df(
        spark, PRODUCTS, [make_product(n, name="🎁" * 255, price="0") for n in ids]
    )
    assert find_violated_rules(products_df, PRODUCTS, parents) == []


def test_row_with_multiple_violations_is_counted_once(spark, parents, either_plan):
    rows = [
        make_product(1),
        make_product(2, sku="twice"),
        make_product(2, sku="twice", price="-1", store_id=9),
        make_product(None),
        make_product(None),
        make_product(3, category_id=9),
    ]
    assert count_broken_rows(make_df(spark, PRODUCTS, rows), PRODUCTS, parents) == 5


def test_hash_collisions_are_not_reported_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    table = Table("names", (Field("name", "string"),), unique=(("name",),))
    names_df = make_df(
        spark, table, [{"name": name} for name in ("cup", "pot", None, None)]
    )
    assert find_violated_rules(names_df, table) == []
    assert find_violated_rules(names_df.union(names_df), table) == ["duplicate:name"]
