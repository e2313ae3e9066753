"""Integration tests for multiple inputs and jobs on one warehouse, with hand-calculated results."""

from datetime import date, datetime

import pytest

from stallbook.catalog import jobs as catalog
from stallbook.catalog.live import LiveTables
from stallbook.mart import history
from stallbook.mart import jobs as mart
from stallbook.mart.tables import DIM_PRODUCT, FACT_SALES
from stallbook.plans.live_run import live_warehouse_run
from stallbook.sales import jobs as sales
from stallbook.summaries import jobs as summaries
from stallbook.summaries import refresh
from tests.support import (
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
    stop,
)

RECEIPT_METADATA = {"received_at": "2026-09-01T00:00:00"}
POT_DELIVERY = {
    "delivery_id": 1,
    "store_id": 1,
    "category_id": 1,
    "name": "pot",
    "price": "7",
    **RECEIPT_METADATA,
}
KETTLE_PRODUCT = {
    "id": 1,
    "store_id": 1,
    "category_id": 1,
    "name": "kettle",
    "price": "5",
}
TWO_STORE_DATASET = {
    "stores": [{"id": 1, "name": "corner shop"}, {"id": 2, "name": "closing down"}],
    "products": [
        KETTLE_PRODUCT,
        KETTLE_PRODUCT | {"id": 2, "store_id": 2, "name": "pan"},
    ],
    "catalog_edits": [{"delivery_id": 1, "edit_kind": "delete_store", "store_id": 2}],
}


def make_sale_delivery(delivery_id: int, **overrides) -> dict:
    message = make_sale(delivery_id, **overrides)
    return {
        "delivery_id": delivery_id,
        "transaction_id": message.pop("id"),
        **message,
        **RECEIPT_METADATA,
    }


def make_category_edit(
    delivery_id: int, category_id: int, name: str, parent_id: int | None = None
) -> dict:
    edit_metadata = {"delivery_id": delivery_id, "edit_kind": "put_category"}
    return edit_metadata | {
        "category_id": category_id,
        "name": name,
        "parent_id": parent_id,
    }


@pytest.fixture
def run(spark, warehouse):
    return lambda job, export_dir, **options: job(
        spark, export_dir, warehouse_dir=warehouse.folder, **options
    )


def test_refresh_recomputes_for_new_export_and_is_otherwise_incremental(
    run, tmp_path, monkeypatch
):
    initial_dir = write_single_product_exports(
        tmp_path / "1",
        sales_transactions=[make_sale(1)],
        sales_feed=[make_sale_delivery(2)],
    )
    updated_dir = write_single_product_exports(
        tmp_path / "2",
        sales_transactions=[make_sale(1), make_sale(2), make_sale(3)],
        sales_feed=[make_sale_delivery(3)],
    )

    def refresh_totals(export_dir):
        result_df = run(summaries.monthly_store_sales_refresh, export_dir)
        return collect_sorted_rows(result_df, "total_transactions", "total_revenue")

    assert refresh_totals(initial_dir) == [(2, 10)]
    assert refresh_totals(updated_dir) == [(3, 15)]
    monkeypatch.setattr(refresh, "recompute_monthly_store_sales", stop)
    assert refresh_totals(updated_dir) == [(3, 15)]


def test_category_upserts_accumulate_across_batches(run, tmp_path):
    batches = [
        [make_category_edit(1, 1, "cookware"), make_category_edit(2, 2, "garden")],
        [make_category_edit(3, 3, "spades", parent_id=2)],
    ]
    for batch_index, edits in enumerate(batches):
        export_dir = write_single_product_exports(
            tmp_path / str(batch_index), catalog_edits=edits
        )
        merged_df = run(mart.dim_category_upsert, export_dir)
    assert collect_sorted_rows(
        merged_df, "category_key", "category_name", "parent_category_name"
    ) == [
        (1, "cookware", None),
        (2, "garden", None),
        (3, "spades", "garden"),
    ]


def test_fact_table_is_limited_to_loaded_years_until_backfilled(
    run, warehouse, tmp_path
):
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[make_sale(1), make_sale(2, sale_date="2025-12-31")],
        sales_feed=[
            make_sale_delivery(3, sale_date="2025-03-01"),
            make_sale_delivery(4),
        ],
    )
    run(mart.mart_rebuild, export_dir)
    run(mart.dim_time_load, export_dir)
    assert collect_sorted_rows(
        run(mart.fact_sales_append, export_dir), "transaction_id"
    ) == [(4,)]
    with pytest.raises(ValueError, match="not in 2025"):
        run(mart.fact_sales_append, export_dir, year=2025)

    report_before_backfill = collect_sorted_rows(
        run(sales.monthly_category_sales, export_dir)
    )
    run(mart.mart_history_backfill, export_dir)
    run(mart.fact_sales_append, export_dir)
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_SALES), "sales_key", "transaction_id"
    )
    assert fact_rows == [(1, 1), (2, 4), (3, 2), (4, 3)]
    assert collect_sorted_rows(warehouse.read("monthly_category_sales"), "year") == [
        (2025,),
        (2026,),
    ]
    assert (
        collect_sorted_rows(run(sales.monthly_category_sales, export_dir))
        == report_before_backfill
    )


def test_feed_sales_are_included_in_summaries_and_preserved_by_backfill(
    run, warehouse, tmp_path
):
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[make_sale(5, customer_id=20)],
        sales_feed=[make_sale_delivery(2, customer_id=10)],
        customer_accounts=[{"customer_id": 10}, {"customer_id": 20}],
    )
    run(mart.mart_incremental_load, export_dir)
    run(summaries.refresh_summaries, export_dir)
    for summary in ("monthly_store_sales", "monthly_store_category_sales"):
        assert collect_sorted_rows(warehouse.read(summary), "total_revenue") == [(10,)]

    assert collect_sorted_rows(run(mart.fact_customer_backfill, export_dir)) == [
        (date(2026, 8, 1), 2, 2, 2)
    ]
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_SALES), "sales_key", "transaction_id", "customer_key"
    )
    assert fact_rows == [(1, 5, 2), (2, 2, 1)]


def test_deletes_and_inserts_persist_after_loading_new_export(
    spark, run, warehouse, tmp_path
):
    initial_dir = write_single_product_exports(
        tmp_path / "1",
        **TWO_STORE_DATASET,
        product_feed=[POT_DELIVERY],
        inventory=[{"id": 1, "product_id": 8, "quantity": 1}],
    )
    updated_dir = write_single_product_exports(
        tmp_path / "2",
        **TWO_STORE_DATASET,
        sales_transactions=[make_sale(1), make_sale(2, product_id=2)],
    )
    run(catalog.products_insert, initial_dir)
    run(catalog.store_cascade_delete, initial_dir)
    row_counts = dict(collect_sorted_rows(run(mart.mart_rebuild, updated_dir)))
    assert (row_counts["dim_store"], row_counts["fact_sales"]) == (1, 1)
    assert collect_sorted_rows(
        warehouse.read(DIM_PRODUCT), "product_id", "product_name"
    ) == [
        (1, "kettle"),
        (9, "pot"),
    ]
    assert collect_sorted_rows(
        LiveTables(spark, updated_dir, warehouse.snapshot()).sales, "id"
    ) == [(1,)]


def test_mart_sync_preserves_keys_and_history_and_is_idempotent(
    run, warehouse, tmp_path
):
    initial_dir = write_single_product_exports(
        tmp_path / "1", sales_transactions=[make_sale(7), make_sale(8, product_id=0)]
    )
    updated_dir = write_single_product_exports(
        tmp_path / "2",
        products=[
            KETTLE_PRODUCT | {"name": "red kettle"},
            KETTLE_PRODUCT | {"id": 0, "name": "lid"},
        ],
        sales_transactions=[make_sale(7, quantity_sold=9), make_sale(8, product_id=0)],
    )
    invalid_dir = write_single_product_exports(
        tmp_path / "3", sales_transactions=[make_sale(9, unit_price_at_sale="-1")]
    )
    run(mart.mart_rebuild, initial_dir)
    for day in (2, 3):
        run(mart.mart_sync, updated_dir, run_time=datetime(2026, 10, day))
    with pytest.raises(ValueError, match="unit_price"):
        run(mart.mart_sync, invalid_dir)

    snapshot = warehouse.snapshot()
    facts_df = snapshot.read(FACT_SALES).withColumn(
        "loaded", history.load_time_column(snapshot, FACT_SALES)
    )
    assert collect_sorted_rows(
        facts_df, "sales_key", "product_key", "quantity_sold", "loaded"
    ) == [
        (1, 1, 1, datetime(2026, 10, 1)),
        (2, 2, 1, datetime(2026, 10, 2)),
    ]
    product_names = collect_sorted_rows(
        snapshot.read(DIM_PRODUCT), "product_key", "product_name"
    )
    assert product_names == [(1, "red kettle"), (2, "lid")]


def test_interrupted_live_run_completes_on_retry(run, tmp_path, monkeypatch):
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        **TWO_STORE_DATASET,
        sales_transactions=[make_sale(1)],
        sales_feed=[
            make_sale_delivery(2),
            make_sale_delivery(3, product_id=2),
            make_sale_delivery(4) | {"transaction_id": 3},
        ],
        product_feed=[POT_DELIVERY],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, "category_subtree_delete", stop)
        run(live_warehouse_run, export_dir)
    after_df = run(live_warehouse_run, export_dir).filter("stage = 'after'")
    table_metrics = {
        name: (row_count, total)
        for _, name, row_count, total in collect_sorted_rows(after_df)
    }
    assert table_metrics["sales_transactions"] == table_metrics["fact_sales"] == (2, 10)
    assert table_metrics["products"] == table_metrics["dim_product"] == (2, 12)
    assert table_metrics["monthly_store_sales"] == (1, 10)
