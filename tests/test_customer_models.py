"""Tests for customer models: quality on holdout months and output invariants."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.baskets import frequent_pairs
from stallbook.customers import jobs, recommendations, repeat_purchase
from stallbook.sources.exports import Exports
from stallbook.sources.tables import PRODUCTS, SALES
from tests.support import (
    SMALL_DATA_DIR,
    assert_matches_sql,
    record_calls,
    make_df,
    write_single_product_exports,
    collect_sorted_rows,
    run_sql,
    make_sale,
)

OUTCOMES_SQL = """
SELECT customer_id,
       count(*) FILTER (sale_date BETWEEN '2026-05-01' AND '2026-06-30') AS recent_sales,
       bool_or(sale_date BETWEEN '2026-07-01' AND '2026-08-31') AS bought_again
FROM sales_transactions SEMI JOIN customer_accounts USING (customer_id)
GROUP BY ALL HAVING min(sale_date) < '2026-07-01'
"""

PURCHASES_SQL = """
SELECT customer_id, product_id, sale_date FROM sales_transactions WHERE customer_id IS NOT NULL
"""

CUSTOMER_FEATURES_SQL = """
SELECT customer_id, (DATE '2026-08-31' - max(sale_date))::INT AS recency_days, count(*) AS sales,
       count(DISTINCT store_id) AS stores, avg(unit_price_at_sale) AS avg_unit_price
FROM sales_transactions JOIN products ON products.id = product_id
WHERE sale_date BETWEEN '2026-01-01' AND '2026-08-31' AND customer_id IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture(params=["awkward", "empty", "one_customer"])
def scant_dir(request, awkward_dir, empty_dir, tmp_path):
    if request.param == "one_customer":
        return write_single_product_exports(
            tmp_path / "shop",
            sales_transactions=[make_sale(1, customer_id=1, sale_date="2026-02-01")],
            customer_accounts=[{"customer_id": 1}],
        )
    return awkward_dir if request.param == "awkward" else empty_dir


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_outperforms_recent_sales_baseline(spark, warehouse):
    result_df = jobs.repeat_purchase_prediction(
        spark, SMALL_DATA_DIR, warehouse_dir=warehouse.folder
    )
    assert_matches_sql(result_df.drop("score"), OUTCOMES_SQL, SMALL_DATA_DIR)
    _, recent_sales, labels, scores = zip(*result_df.collect(), strict=True)
    auc_by_predictor = {
        "score": area_under_roc(scores, labels),
        "recent_sales": area_under_roc(recent_sales, labels),
    }
    assert auc_by_predictor["score"] > auc_by_predictor["recent_sales"]
    assert dict(
        collect_sorted_rows(warehouse.read(jobs.REPEAT_PURCHASE_QUALITY))
    ) == pytest.approx(auc_by_predictor)


def test_repeat_purchase_model_is_no_worse_than_baseline_on_short_history(spark):
    reader = Exports(spark, SMALL_DATA_DIR)
    sales_df = reader.sales.where("sale_date >= '2026-05-01'")
    predictions_df = repeat_purchase.predict_repeat_purchases(
        sales_df, reader.customers, date(2026, 7, 1), 2
    )
    _, recent_sales, labels, scores = zip(*predictions_df.collect(), strict=True)
    assert area_under_roc(scores, labels) >= area_under_roc(recent_sales, labels)


def test_repeat_purchase_scores_do_not_leak_future_sales(spark):
    reader = Exports(spark, SMALL_DATA_DIR)
    cutoff = date(2026, 7, 1)

    def compute_scores(sales_df):
        predictions_df = repeat_purchase.predict_repeat_purchases(
            sales_df, reader.customers, cutoff, 2
        )
        return collect_sorted_rows(predictions_df, "customer_id", "score")

    assert compute_scores(reader.sales) == compute_scores(
        reader.sales.where(F.col("sale_date") < cutoff).repartition(5)
    )


def test_repeat_purchase_scores_are_probabilities_on_sparse_data(spark, scant_dir):
    result_df = jobs.repeat_purchase_prediction(spark, scant_dir)
    assert_matches_sql(result_df.drop("score"), OUTCOMES_SQL, scant_dir)
    assert all(0 <= row.score <= 1 for row in result_df.collect())


class PurchaseHistory:
    """Each customer's purchases before and during August, and their recommendation candidates."""

    def __init__(self, folder):
        self.before = defaultdict(set)
        self.august = defaultdict(set)
        for customer, product, sale_date in run_sql(PURCHASES_SQL, folder).fetchall():
            if sale_date < date(2026, 9, 1):
                (self.before if sale_date < date(2026, 8, 1) else self.august)[
                    customer
                ].add(product)
        buyer_counts = Counter(
            product for products in self.before.values() for product in products
        )
        active_products = run_sql(
            "SELECT id FROM products WHERE status = 'active'", folder
        ).fetchall()
        self._popular = sorted(
            (p for (p,) in active_products if p in buyer_counts),
            key=lambda p: (-buyer_counts[p], p),
        )

    def candidates(self, customer):
        return [
            product for product in self._popular if product not in self.before[customer]
        ]

    def hits(self, recommended):
        return sum(
            bool(self.august[customer] & set(products))
            for customer, products in recommended.items()
        )

    def checked_picks(self, recommendations_df):
        rows_by_customer = defaultdict(list)
        for row in sorted(recommendations_df.collect()):
            rows_by_customer[row.customer_id].append(row)
        assert set(rows_by_customer) <= set(self.before)
        for customer in self.before:
            rows, eligible = rows_by_customer[customer], self.candidates(customer)
            assert [row.pick_rank for row in rows] == list(
                range(1, len(eligible[:10]) + 1)
            )
            assert len({row.product_id for row in rows} & set(eligible)) == len(rows)
            assert rows == sorted(rows, key=lambda row: -row.score)
        return {
            customer: [row.product_id for row in rows]
            for customer, rows in rows_by_customer.items()
        }


def test_recommendations_outperform_popularity_baseline_on_holdout_month(
    spark, warehouse
):
    purchases = PurchaseHistory(SMALL_DATA_DIR)
    result_df = jobs.customer_recommendations(
        spark, SMALL_DATA_DIR, warehouse_dir=warehouse.folder
    )
    hits = {
        "model": purchases.hits(purchases.checked_picks(result_df)),
        "popularity": purchases.hits(
            {c: purchases.candidates(c)[:10] for c in purchases.before}
        ),
    }
    assert hits["model"] > hits["popularity"]
    assert (
        dict(collect_sorted_rows(warehouse.read(jobs.RECOMMENDATION_QUALITY))) == hits
    )


def test_bulk_orders_are_downweighted_smoothly_regardless_of_basket_threshold(spark):
    products_df = make_df(
        spark, PRODUCTS, [{"id": n, "status": "active"} for n in (1, 2)]
    )

    def compute_scores(bulk_size, small_basket):
        baskets = [range(bulk_size), *[[0, 1], [0, 2]] * 2, [0, 2], [0], [1]]
        baskets += [[100 + n] for n in range(600)]
        history = [
            make_sale(0, customer_id=customer, product_id=product)
            for customer, basket in enumerate(baskets)
            for product in basket
        ]
        sales_df = make_df(spark, SALES, history)
        candidates_df = recommendations.score_candidates(
            sales_df, products_df, 10, small_basket
        )
        return dict(
            collect_sorted_rows(
                candidates_df.where("customer_id = 6"), "product_id", "score"
            )
        )

    bulk_scores = compute_scores(33, small_basket=32)
    assert bulk_scores[2] > bulk_scores[1] > recommendations.MIN_CONFIDENCE
    assert bulk_scores == compute_scores(33, small_basket=1000)
    assert bulk_scores == pytest.approx(compute_scores(32, small_basket=32), rel=0.02)


def test_recommendations_outperform_popularity_baseline_without_basket_ids(spark):
    reader = Exports(spark, SMALL_DATA_DIR)
    purchases = PurchaseHistory(SMALL_DATA_DIR)
    history_df = reader.sales.where("sale_date < '2026-08-01'").drop("basket_id")
    candidates_df = recommendations.score_candidates(history_df, reader.products, 10)
    top_k_df = recommendations.top_k_by_score(candidates_df, 10)
    baseline = {
        customer: purchases.candidates(customer)[:10] for customer in purchases.before
    }
    assert purchases.hits(purchases.checked_picks(top_k_df)) > purchases.hits(baseline)


def test_recommendations_are_complete_on_sparse_data(spark, scant_dir, either_plan):
    PurchaseHistory(scant_dir).checked_picks(
        jobs.customer_recommendations(spark, scant_dir)
    )


def test_recommends_less_popular_products_when_top_products_are_already_purchased(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 7)
    purchased = {1: range(40), 2: range(43)}
    history = [
        make_sale(0, customer_id=c, product_id=p)
        for c, products in purchased.items()
        for p in products
    ]
    products_df = make_df(
        spark, PRODUCTS, [{"id": n, "status": "active"} for n in range(50)]
    )
    candidates_df = recommendations.score_candidates(
        make_df(spark, SALES, history), products_df, 10
    )
    top_k_df = recommendations.top_k_by_score(candidates_df, 10)
    assert collect_sorted_rows(top_k_df, "customer_id", "product_id") == [
        (1, 40),
        (1, 41),
        (1, 42),
    ]


def test_scoring_generates_pairs_once_and_limits_popularity_candidates(
    spark, monkeypatch
):
    pairing_calls = record_calls(monkeypatch, frequent_pairs, "anchored_pairs")
    history = [make_sale(0, customer_id=n // 20, product_id=n) for n in range(40)]
    products_df = make_df(
        spark, PRODUCTS, [{"id": n, "status": "active"} for n in range(40)]
    )
    candidates_df = recommendations.score_candidates(
        make_df(spark, SALES, history), products_df, 2
    )
    assert collect_sorted_rows(candidates_df, "customer_id", "product_id") == [
        (0, 20),
        (0, 21),
        (1, 0),
        (1, 1),
    ]
    assert len(pairing_calls) == 1


def test_segments_are_compact_and_converged(spark):
    result_df = jobs.customer_segments(spark, SMALL_DATA_DIR)
    assert_matches_sql(result_df.drop("segment"), CUSTOMER_FEATURES_SQL, SMALL_DATA_DIR)
    rows = np.array(result_df.collect())
    features, segments = np.log1p(rows[:, 1:5]), rows[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))

    centroids = np.array([features[segments == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_every_customer_is_assigned_a_segment_on_sparse_data(spark, scant_dir):
    result_df = jobs.customer_segments(spark, scant_dir)
    assert_matches_sql(result_df.drop("segment"), CUSTOMER_FEATURES_SQL, scant_dir)
    assert {row.segment for row in result_df.collect()} <= set(range(5))
