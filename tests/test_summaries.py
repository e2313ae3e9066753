"""Tests for when materialized summaries are refreshed and when they must remain unchanged."""

import pytest

from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports
from stallbook.summaries import definitions, jobs, refresh
from stallbook.summaries.tables import MONTHLY_STORE_SALES, STORE_CATEGORY_INVENTORY
from tests.support import (
    TINY_DATA_DIR,
    get_final_plan,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
    stop,
)


def test_incremental_refresh_matches_full_recompute(spark, warehouse, awkward_dir):
    exports = Exports(spark, awkward_dir)

    def refresh_and_collect(refresh_fn, *args):
        with warehouse.change() as txn:
            refresh_fn(txn, exports, *args)
        return collect_sorted_rows(warehouse.read(MONTHLY_STORE_SALES))

    stale_rows = refresh_and_collect(refresh.recompute_monthly_store_sales)
    assert refresh_and_collect(refresh.add_sales, exports.sales_feed) == stale_rows
    fresh_rows = refresh_and_collect(refresh.catch_up_monthly_store_sales)
    assert fresh_rows != stale_rows
    assert refresh_and_collect(refresh.add_sales, exports.sales_feed) == fresh_rows
    assert refresh_and_collect(refresh.catch_up_monthly_store_sales) == fresh_rows
    assert refresh_and_collect(refresh.recompute_monthly_store_sales) == fresh_rows
    assert refresh_and_collect(refresh.catch_up_monthly_store_sales) == fresh_rows


def test_late_arriving_sale_rewrites_only_its_month_partition(
    spark, warehouse, tmp_path
):
    late_sale = make_sale(
        3, sale_date="2026-01-20", delivery_id=1, received_at="2026-09-01"
    )
    late_sale["transaction_id"] = late_sale.pop("id")
    source_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[make_sale(1, sale_date="2026-01-05"), make_sale(2)],
        sales_feed=[late_sale],
    )
    jobs.monthly_store_sales(spark, source_dir, warehouse_dir=warehouse.folder)
    files_before = set(warehouse.read(MONTHLY_STORE_SALES).inputFiles())
    refreshed_df = jobs.monthly_store_sales_refresh(
        spark, source_dir, warehouse_dir=warehouse.folder
    )
    assert collect_sorted_rows(refreshed_df, "total_revenue", "stale_revenue") == [
        (5, 5),
        (10, 5),
    ]
    (unchanged_file,) = files_before & set(
        warehouse.read(MONTHLY_STORE_SALES).inputFiles()
    )
    assert "sale_month=2026-08-01" in unchanged_file


@pytest.mark.parametrize(
    ("summary", "store", "renew"),
    [
        (
            MONTHLY_STORE_SALES,
            jobs.monthly_store_sales,
            jobs.monthly_store_sales_refresh,
        ),
        (
            STORE_CATEGORY_INVENTORY,
            jobs.store_category_inventory,
            jobs.store_category_inventory_refresh,
        ),
    ],
    ids=["sales", "stock"],
)
def test_failed_refresh_preserves_existing_summary(
    spark, warehouse, monkeypatch, summary, store, renew
):
    rows_before = collect_sorted_rows(
        store(spark, TINY_DATA_DIR, warehouse_dir=warehouse.folder)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "require_valid", stop)
        renew(spark, TINY_DATA_DIR, warehouse_dir=warehouse.folder)
    assert collect_sorted_rows(warehouse.read(summary)) == rows_before
    retried_df = renew(spark, TINY_DATA_DIR, warehouse_dir=warehouse.folder)
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        renew(spark, TINY_DATA_DIR)
    )


def test_mart_summary_is_unchanged_until_refreshed(spark, warehouse, awkward_dir):
    def read_summary(source_dir):
        return collect_sorted_rows(
            jobs.monthly_store_category_sales(
                spark, source_dir, warehouse_dir=warehouse.folder
            )
        )

    initial_rows = read_summary(awkward_dir)
    assert read_summary(TINY_DATA_DIR) == initial_rows
    jobs.refresh_summaries(spark, TINY_DATA_DIR, warehouse_dir=warehouse.folder)
    assert (
        read_summary(TINY_DATA_DIR)
        == collect_sorted_rows(jobs.monthly_store_category_sales(spark, TINY_DATA_DIR))
        != initial_rows
    )


def test_stores_with_same_name_are_aggregated_with_single_shuffle_on_name(
    spark, tmp_path, either_plan
):
    product_fields = {"category_id": 1, "name": "kettle", "price": "5"}
    source_dir = write_single_product_exports(
        tmp_path / "shop",
        stores=[{"id": n, "name": "corner shop"} for n in (1, 2)],
        products=[{"id": n, "store_id": n, **product_fields} for n in (1, 2)],
        sales_transactions=[
            make_sale(1),
            make_sale(2, quantity_sold=2),
            make_sale(3, product_id=2),
        ],
    )
    star = SalesStar.from_exports(Exports(spark, source_dir), 2026)
    summary_df = definitions.monthly_store_category_sales(star)
    assert collect_sorted_rows(summary_df) == [
        ("corner shop", "kitchen", 2026, "August   ", 20, 4, 3)
    ]
    assert get_final_plan(summary_df).count("partitioning(store_name") == 1
