"""Test market basket analyses against brute force and on a basket too large to enumerate."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from stallbook.baskets import associations, top_pairs
from stallbook.baskets.frequent_pairs import Baskets, FrequentPairs
from stallbook.operators.sizing import fits_broadcast
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports
from stallbook.sources.scratch import pinned
from stallbook.sql import load_statement
from tests.support import (
    TINY_DATA_DIR,
    assert_matches_sql,
    record_calls,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
    settings,
)


@pytest.fixture(scope="module")
def lines():
    """Return line items for baskets of varied sizes over few products, with duplicates and null basket IDs."""
    rng = random.Random(11)
    sizes = {basket: rng.choice([1, 2, 3, 5, 8, 14]) for basket in [None, *range(45)]}
    return [
        (basket, rng.randrange(11))
        for basket, size in sizes.items()
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def set_counts(lines):
    baskets = defaultdict(set)
    for basket, product in lines:
        if basket is not None:
            baskets[basket].add(product)
    return Counter(
        itemset
        for products in baskets.values()
        for size in range(2, len(products) + 1)
        for itemset in combinations(sorted(products), size)
    )


@pytest.fixture(
    scope="module",
    params=[0, 4, 100],
    ids=["all_shelved", "some_shelved", "none_shelved"],
)
def baskets(request, spark, lines):
    return Baskets(
        spark.createDataFrame(lines, "basket_id long, product_id long"), request.param
    )


@pytest.fixture(scope="module")
def giant_basket_sales(spark):
    """Return sales for one basket of 150,000 products (11 billion pairs) and four small baskets."""
    giant = spark.range(150_000).selectExpr("0L AS basket_id", "id AS product_id")
    small = spark.range(12).selectExpr(
        "1 + id DIV 3 AS basket_id", "id % 3 AS product_id"
    )
    return pinned(giant.union(small))


@pytest.mark.parametrize("minimum", [1, 3, 10])
def test_frequent_pairs(baskets, set_counts, minimum):
    counts = FrequentPairs(baskets, minimum).counts().collect()
    actual = sorted(
        (*sorted([row.rare_id, row.common_id]), row.shared_baskets) for row in counts
    )
    assert actual == sorted(
        (*itemset, count)
        for itemset, count in set_counts.items()
        if len(itemset) == 2 and count >= minimum
    )


def test_frequent_itemsets_of_every_size(baskets, set_counts):
    itemsets = associations.mine_frequent_itemsets(
        baskets, min_baskets=2, one_basket_in=16
    )
    expected = {
        ",".join(map(str, itemset)): n
        for itemset, n in set_counts.items()
        if n >= 45 / 16
    }
    assert collect_sorted_rows(itemsets, "product_ids", "baskets") == sorted(
        expected.items()
    )
    assert itemsets.agg(F.max("set_size")).first()[0] >= 5


def test_giant_basket_counts_towards_itemset_support(giant_basket_sales):
    itemsets = associations.mine_frequent_itemsets(
        Baskets(giant_basket_sales), 5, 10_000
    )
    assert collect_sorted_rows(itemsets, "product_ids", "baskets") == [
        ("0,1", 5),
        ("0,1,2", 5),
        ("0,2", 5),
        ("1,2", 5),
    ]


def test_giant_basket_of_frequent_products_is_not_enumerated(spark, giant_basket_sales):
    single_item_baskets = spark.range(300_000).selectExpr(
        "100 + id AS basket_id", "id DIV 2 AS product_id"
    )
    rules = associations.build_association_rules(
        Baskets(giant_basket_sales.union(single_item_baskets)), 3, 1
    )
    assert collect_sorted_rows(
        rules, "product_id", "other_product_id", "shared_baskets"
    ) == [
        (0, 1, 5),
        (1, 0, 5),
        (2, 0, 5),
    ]


@pytest.mark.parametrize("k", [3, 5])
def test_giant_basket_counts_towards_top_pairs(spark, giant_basket_sales, k):
    facts = giant_basket_sales.selectExpr(
        "basket_id", "product_id AS product_key", "xxhash64(*) AS transaction_id"
    )
    products = spark.range(150_000).selectExpr(
        "id AS product_key",
        "id AS product_id",
        "format_string('%06d', id) AS product_name",
    )
    result = top_pairs.basket_pairs(SalesStar(facts, products, None, None), k)
    expected = [(0, 1, 5), (0, 2, 5), (1, 2, 5), (0, 3, 1), (0, 4, 1)]
    assert [(int(a), int(b), count) for a, b, count in result.collect()] == expected[:k]


def test_giant_basket_with_duplicate_names_is_counted_without_enumerating_pairs(spark):
    half = 100_000
    ids = spark.range(2 * half)
    facts = ids.selectExpr(
        "0L AS basket_id", "id AS product_key", "id AS transaction_id"
    )
    products = ids.selectExpr(
        "id AS product_key",
        "id AS product_id",
        "IF(id % 2 = 0, 'even', 'odd') AS product_name",
    )
    assert top_pairs.basket_pairs(SalesStar(facts, products, None, None)).collect() == [
        ("even", "odd", comb(half + 1, 2)),
        ("even", "even", comb(half, 2)),
        ("odd", "even", comb(half, 2)),
        ("odd", "odd", comb(half, 2)),
    ]


@pytest.mark.parametrize("first_contenders", [1, 6, 40])
def test_top_pairs_do_not_depend_on_initial_candidate_count(spark, first_contenders):
    star = SalesStar.from_exports(Exports(spark, TINY_DATA_DIR), 2026)
    result = top_pairs.basket_pairs(star, first_contenders=first_contenders)
    assert_matches_sql(result, load_statement("baskets/basket_pairs"), TINY_DATA_DIR)


@pytest.mark.parametrize("other_basket_size", [1, 2])
def test_basket_of_tied_candidates_avoids_skew_and_pair_materialization(
    spark, tmp_path, monkeypatch, other_basket_size
):
    size = 400
    product_defaults = {"store_id": 1, "category_id": 1, "price": "5"}
    folder = write_single_product_exports(
        tmp_path,
        products=[
            {"id": n, "name": f"name {n * 7 % 397}", **product_defaults}
            for n in range(size)
        ],
        sales_transactions=[
            make_sale(n, product_id=n, basket_id=-1) for n in range(size)
        ]
        + [
            make_sale(size + n, product_id=n, basket_id=n // other_basket_size)
            for n in range(size)
        ],
    )
    materialized_counts = []
    max_partition_shares = []
    join_tiles = top_pairs.join_tiles

    def pin_and_record_count(df):
        pinned_df = pinned(df)
        materialized_counts.append(pinned_df.count())
        return pinned_df

    def join_and_record_skew(*args):
        joined_df = join_tiles(*args)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(top_pairs, "pinned", pin_and_record_count)
    monkeypatch.setattr(top_pairs, "join_tiles", join_and_record_skew)
    result = top_pairs.basket_pairs(
        SalesStar.from_exports(Exports(spark, folder), 2026)
    )
    assert_matches_sql(result, load_statement("baskets/basket_pairs"), folder)
    assert max(materialized_counts) <= 2 * size
    assert max(max_partition_shares) <= 0.5


def test_top_candidates_from_large_catalog_are_broadcast(
    spark, giant_basket_sales, monkeypatch
):
    ranking_calls = record_calls(monkeypatch, top_pairs, "_best_pairs")
    product_exprs = (
        "id AS product_key",
        "id AS product_id",
        "string(id) AS product_name",
    )
    facts = giant_basket_sales.filter("basket_id > 0").withColumnRenamed(
        "product_id", "product_key"
    )
    star = SalesStar(
        facts, pinned(spark.range(50_000).selectExpr(*product_exprs)), None, None
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert collect_sorted_rows(top_pairs.basket_pairs(star, 2)) == [
            ("0", "1", 4),
            ("0", "2", 4),
        ]
        assert [fits_broadcast(candidates) for _, candidates, _ in ranking_calls] == [
            True
        ]
