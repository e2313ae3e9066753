"""Tests for the atomicity, idempotency and storage layout of mart loads."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stallbook.functions.dates import Period
from stallbook.mart import dimensions, facts, jobs, upserts
from stallbook.mart.history import MART_LOADS
from stallbook.mart.tables import DIM_CUSTOMER, DIM_STORE, FACT_SALES, MART_TABLES
from stallbook.operators.constraints import ConstraintViolation
from stallbook.plans import full_run
from stallbook.registry import get_all_jobs
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports
from stallbook.sources.tables import SALES
from stallbook.sources.warehouse import Warehouse
from stallbook.sql import load_job_statement
from stallbook.summaries.jobs import monthly_store_category_sales
from stallbook.summaries.tables import MONTHLY_STORE_CATEGORY_SALES
from tests.support import (
    assert_matches_sql,
    record_calls,
    collect_warehouse_tables,
    make_df,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
    stop,
)


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("mart")))
    jobs.mart_rebuild(spark, awkward_dir, warehouse_dir=warehouse.folder)
    return warehouse


@pytest.mark.parametrize(
    "name",
    [
        *full_run.get_sales_reports(star=None, month=None),
        "category_revenue_share",
        "category_tree_sales",
        "daily_sales",
        "price_volume_correlation",
        "store_core_range",
        "store_revenue_forecast",
    ],
)
def test_reports_on_stored_mart_match_reference_sql(spark, awkward_dir, stored, name):
    job = get_all_jobs()[name]
    result_df = job(spark, awkward_dir, warehouse_dir=stored.folder)
    assert not any(SALES.name in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, load_job_statement(job), awkward_dir)


def test_report_raises_when_mart_is_missing(spark, awkward_dir, warehouse):
    with pytest.raises(LookupError, match="has no table fact_sales"):
        get_all_jobs()["top_products"](
            spark, awkward_dir, warehouse_dir=warehouse.folder
        )


def test_every_sale_is_either_loaded_or_rejected(spark, awkward_dir, stored):
    rejected_df = jobs.fact_sales_rejects(spark, awkward_dir)
    all_ids_df = (
        stored.read(FACT_SALES)
        .select("transaction_id")
        .union(rejected_df.select("transaction_id"))
    )
    assert collect_sorted_rows(all_ids_df) == collect_sorted_rows(
        Exports(spark, awkward_dir).sales, "id"
    )
    assert rejected_df.select("reason").distinct().count() == 4


def test_facts_are_sorted_without_derived_columns_and_written_as_zstd_with_contiguous_keys(
    spark, warehouse, awkward_dir, stored, large_plan, monkeypatch
):
    assign_keys_calls = record_calls(monkeypatch, facts, "assign_keys")
    jobs.mart_rebuild(spark, awkward_dir, warehouse_dir=warehouse.folder)
    ((shuffled_df, *_),) = assign_keys_calls
    assert not {"time_key", "total_amount", "discount_amount"} & set(
        shuffled_df.columns
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES)) == collect_sorted_rows(
        stored.read(FACT_SALES)
    )

    paths = list(Path(warehouse.folder, "tables", FACT_SALES.name).rglob("*.parquet"))
    assert paths
    for file in map(pq.ParquetFile, paths):
        keys = file.read()[FACT_SALES.key].to_pylist()
        assert keys == list(range(keys[0], keys[-1] + 1))
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_month_filter_prunes_partitions(stored):
    august_df = (
        SalesStar.from_mart(stored.snapshot()).during(Period.months(2026, 8)).facts
    )
    august_df.collect()
    scan = august_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    august_files = [
        path for path in august_df.inputFiles() if "sale_month=2026-08-01" in path
    ]
    assert (
        scan.metrics().apply("numFiles").value()
        == len(august_files)
        < len(august_df.inputFiles())
    )


@pytest.mark.parametrize(
    ("bad_sale", "failure"),
    [
        (make_sale(1), ConstraintViolation),
        (make_sale(2, quantity_sold=0), ConstraintViolation),
        (
            make_sale(2, quantity_sold=2, unit_price_at_sale="5000000000000"),
            PySparkException,
        ),
    ],
    ids=["repeated_id", "no_quantity", "oversized_amount"],
)
def test_failed_rebuild_preserves_existing_mart(
    spark, warehouse, tmp_path, bad_sale, failure
):
    valid_dir = write_single_product_exports(
        tmp_path / "good", sales_transactions=[make_sale(1)]
    )
    invalid_dir = write_single_product_exports(
        tmp_path / "bad", sales_transactions=[make_sale(1), bad_sale]
    )
    jobs.mart_rebuild(spark, valid_dir, warehouse_dir=warehouse.folder)
    with pytest.raises(failure):
        jobs.mart_rebuild(spark, invalid_dir, warehouse_dir=warehouse.folder)
    assert warehouse.snapshot().version == 1
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "transaction_id") == [(1,)]


def test_interrupted_rebuild_resumes_without_reloading_dimensions(
    spark, warehouse, tmp_path, awkward_dir, monkeypatch
):
    initial_dir = write_single_product_exports(
        tmp_path / "earlier", sales_transactions=[make_sale(1)]
    )
    jobs.mart_rebuild(spark, initial_dir, warehouse_dir=warehouse.folder)
    monthly_store_category_sales(spark, initial_dir, warehouse_dir=warehouse.folder)
    tables_before = collect_warehouse_tables(warehouse)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "require_valid", stop)
        jobs.mart_rebuild(
            spark, awkward_dir, warehouse_dir=warehouse.folder, run_id="night"
        )
    assert collect_warehouse_tables(warehouse) == tables_before

    monkeypatch.setattr(dimensions, "load_dimension", stop)
    counts_df = jobs.mart_rebuild(
        spark, awkward_dir, warehouse_dir=warehouse.folder, run_id="night"
    )
    assert_matches_sql(counts_df, load_job_statement(jobs.mart_rebuild), awkward_dir)
    assert MONTHLY_STORE_CATEGORY_SALES not in warehouse


def test_incremental_load_is_atomic_and_idempotent(
    spark, warehouse, awkward_dir, monkeypatch
):
    def run_load():
        return jobs.mart_incremental_load(
            spark, awkward_dir, warehouse_dir=warehouse.folder
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "quarantine", stop)
        run_load()
    rebuilt_tables = (*MART_TABLES, MART_LOADS)
    assert set(warehouse.snapshot().tables) == {table.name for table in rebuilt_tables}

    assert_matches_sql(
        run_load(), load_job_statement(jobs.mart_incremental_load), awkward_dir
    )
    first_run_tables = collect_warehouse_tables(warehouse)
    assert (
        first_run_tables[facts.REJECTED_DELIVERIES]
        and first_run_tables[upserts.REJECTED_PRODUCT_CHANGES]
    )
    assert_matches_sql(
        run_load(), load_job_statement(jobs.mart_incremental_load), awkward_dir
    )
    assert collect_warehouse_tables(warehouse) == first_run_tables


def test_rejected_deliveries_include_rejection_reason(spark, warehouse, tmp_path):
    overrides_by_reason = {
        "missing:transaction_id": {"transaction_id": None},
        "too_low:quantity_sold": {"quantity_sold": 0},
        "too_large:amount": {
            "quantity_sold": 10,
            "unit_price_at_sale": "1000000000000",
        },
        "unknown:product_id": {"product_id": 2},
        "unknown:sale_date": {"sale_date": "2027-01-01"},
    }
    valid_sale = {key: value for key, value in make_sale(0).items() if key != "id"}
    feed = [
        {
            **valid_sale,
            "delivery_id": n,
            "transaction_id": n,
            "received_at": "2026-09-01",
            **overrides,
        }
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    source_dir = write_single_product_exports(tmp_path / "shop", sales_feed=feed * 2)
    assert jobs.fact_sales_append(
        spark, source_dir, warehouse_dir=warehouse.folder
    ).isEmpty()
    rejected_df = warehouse.read(facts.REJECTED_DELIVERIES)
    assert collect_sorted_rows(rejected_df, "delivery_id", "reason") == list(
        enumerate(overrides_by_reason)
    )


def test_initial_load_does_not_rekey_existing_dimension(
    spark, warehouse, tmp_path, awkward_dir
):
    jobs.dim_store_load(
        spark,
        write_single_product_exports(tmp_path / "shop"),
        warehouse_dir=warehouse.folder,
    )
    jobs.dim_store_load(spark, awkward_dir, warehouse_dir=warehouse.folder)
    assert warehouse.read(DIM_STORE).count() == 1


def test_dim_time_load_is_idempotent(spark, warehouse, awkward_dir):
    first, second = (
        collect_sorted_rows(
            jobs.dim_time_load(spark, awkward_dir, warehouse_dir=warehouse.folder)
        )
        for _ in range(2)
    )
    assert first == second


def test_facts_have_customer_key_only_after_tracking_is_enabled(
    spark, warehouse, tmp_path
):
    source_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[make_sale(1, customer_id=8)],
        customer_accounts=[{"customer_id": 8}],
    )
    jobs.mart_rebuild(spark, source_dir, warehouse_dir=warehouse.folder)
    files_before = warehouse.read(FACT_SALES).inputFiles()
    incoming_sales = [
        make_sale(1, quantity_sold=9),
        make_sale(2, customer_id=8),
        make_sale(3),
        make_sale(4, customer_id=404),
    ]
    for _ in range(2):
        with warehouse.change() as txn:
            facts.track_customers(
                txn, Exports(spark, source_dir).customers, datetime(2026, 9, 1)
            )
            facts.append_facts(
                txn, facts.transactions(make_df(spark, SALES, incoming_sales))
            )

    mart = warehouse.snapshot()
    facts_df = facts.with_natural_keys(mart.read(FACT_SALES), mart, DIM_CUSTOMER)
    assert collect_sorted_rows(
        facts_df, "sales_key", "total_amount", "customer_id"
    ) == [
        (1, Decimal(5), None),
        (2, Decimal(5), 8),
        (3, Decimal(5), None),
        (4, Decimal(5), None),
    ]
    assert set(files_before) < set(mart.read(FACT_SALES).inputFiles())

    jobs.mart_rebuild(spark, source_dir, warehouse_dir=warehouse.folder)
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "transaction_id", "customer_key"
    ) == [(1, 1)]


def test_interrupted_full_run_commits_nothing_and_skips_completed_steps_on_resume(
    spark, warehouse, awkward_dir, monkeypatch
):
    def run_pipeline():
        return full_run.warehouse_full_run(
            spark, awkward_dir, warehouse_dir=warehouse.folder, run_id="night"
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "basket_pairs", stop)
        run_pipeline()
    assert warehouse.snapshot().tables == {}

    monkeypatch.setattr(facts, "reload_facts", stop)
    monkeypatch.setattr(full_run.stock, "inventory_rollup", stop)
    assert_matches_sql(
        run_pipeline(), load_job_statement(full_run.warehouse_full_run), awkward_dir
    )
