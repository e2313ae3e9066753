"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from stallbook.sales import estimates, jobs
from stallbook.sql import resolve_includes
from tests.support import SMALL_DATA_DIR, run_sql


@pytest.fixture(params=["exports", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    return {"exports": SMALL_DATA_DIR, "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def test_customer_reach_is_within_tolerance_at_every_rollup_level(spark, folder):
    exact = run_sql(
        """
        SELECT bit_count(grouping(store_id, month)), store_id, month,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM sales_transactions)
        JOIN products ON products.id = product_id
        WHERE customer_id IS NOT NULL
        GROUP BY ROLLUP (store_id, month) HAVING count(*) > 0
        """,
        folder,
    ).fetchall()
    estimated = {
        row[:4]: row[4] for row in jobs.approx_customer_reach(spark, folder).collect()
    }
    assert estimated == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=1) for row in exact
    }


def test_customer_reach_is_accurate_when_cardinality_exceeds_sketch_registers(spark):
    sales_df = spark.range(300_000).selectExpr(
        "id",
        "id % 2 AS product_id",
        "DATE '2026-01-01' AS sale_date",
        "id DIV 2 AS customer_id",
    )
    products_df = spark.range(2).selectExpr("id", "id AS store_id")
    approx_counts = [
        row.approx_customers
        for row in estimates.estimate_distinct_customers(
            sales_df, products_df
        ).collect()
    ]
    assert approx_counts == [pytest.approx(150_000, rel=0.03)] * 5


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = """
-- with mart/mart_sales
SELECT category_id, list_sort(list(unit_price_at_sale)) FROM mart_sales GROUP BY ALL
"""
    prices = dict(run_sql(resolve_includes(sql), folder).fetchall())
    rows = jobs.approx_sale_price_quantiles(spark, folder).collect()
    assert {row.category_id: row.sales for row in rows} == {
        category_id: len(values) for category_id, values in prices.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for column, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(prices[row.category_id], row[column]) + 1
            max_rank = bisect_right(prices[row.category_id], row[column])
            tolerance = 0.005 * row.sales + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.sales <= max_rank + tolerance


def assert_best_sellers(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row.product_id for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.002 * total
    }
    for row in rows:
        assert exact_counts[row.product_id] >= 0.001 * total
        assert row.approx_sales == pytest.approx(
            exact_counts[row.product_id], abs=0.001 * total
        )
        assert row.all_sales == total


def test_approx_best_sellers_finds_all_heavy_hitters(spark, folder):
    exact = run_sql(
        "SELECT product_id, count(*) FROM sales_transactions GROUP BY ALL", folder
    )
    assert_best_sellers(
        jobs.approx_best_sellers(spark, folder).collect(), dict(exact.fetchall())
    )


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 ELSE id END"
    )
    sales_df = spark.range(0, 200_000, 1, 3).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    exact_counts = dict(sales_df.groupBy("product_id").count().collect())
    assert_best_sellers(
        estimates.estimate_best_sellers(sales_df).collect(), exact_counts
    )
