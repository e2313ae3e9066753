"""Mart-wide loads. Each commits all its tables atomically as a single version."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from stallbook.catalog.views import category_names, listings, store_names
from stallbook.defaults import RUN_TIME
from stallbook.functions.dates import Period
from stallbook.mart import dimensions, facts, history, upserts
from stallbook.mart.pending import PENDING_PRODUCTS, merge_pending
from stallbook.mart.tables import (
    CATEGORY_TREE,
    CUSTOMER_KEY,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    FACT_SALES,
)
from stallbook.operators.merge import apply_defaults
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse
from stallbook.summaries.tables import MONTHLY_STORE_CATEGORY_SALES


def product_dimension_rows(exports: Exports) -> DataFrame:
    return dimensions.build_product_dimension(
        listings(exports.products),
        store_names(exports.stores),
        category_names(exports.categories),
    )


def rebuild_mart(
    txn: WarehouseTransaction,
    exports: Exports,
    sales: DataFrame,
    year: int,
    run_time: datetime = RUN_TIME,
) -> None:
    """Rebuild the four dimensions and reload the fact table with the ``sales`` for ``year``.

    A transaction with a run ID reuses tables completed by an earlier attempt. The existing
    summary is dropped because it is now stale. Customer tracking is preserved if enabled, with
    ``run_time`` as the load timestamp for new customers.
    """
    rebuild_dimensions(txn, exports, year)
    _add_new_customers(txn, exports, run_time)
    reload = partial(
        facts.reload_facts, txn, facts.transactions(sales), Period.year(year)
    )
    txn.once(FACT_SALES.name, reload)
    txn.drop(MONTHLY_STORE_CATEGORY_SALES)
    history.record_load(txn, run_time, afresh=True)


def rebuild_dimensions(txn: WarehouseTransaction, exports: Exports, year: int) -> None:
    """Run the dimension step of ``rebuild_mart``. The new keys invalidate existing fact rows."""
    calendar = dimensions.build_calendar_dimension(txn.spark, Period.year(year))
    dimension_dfs = {DIM_TIME: calendar, **_build_catalog_dimensions(exports)}
    txn.drop(CATEGORY_TREE)
    txn.drop(PENDING_PRODUCTS)

    def load(table: Table) -> None:
        txn.once(
            table.name,
            lambda: dimensions.load_dimension(txn, table, dimension_dfs[table]),
        )

    run_concurrently(txn.spark, *(partial(load, table) for table in dimension_dfs))


def ensure_mart(warehouse: Warehouse, exports: Exports, year: int) -> Snapshot:
    """Return a snapshot of the mart, building it if missing. Raise if ``year`` is out of range."""
    with warehouse.change() as txn:
        if FACT_SALES not in txn:
            rebuild_mart(txn, exports, exports.sales, year)
        period = facts.get_period(txn)
        if not period.first.year <= year <= period.last.year:
            raise ValueError(
                f"the mart runs from {period.first} to {period.last}, not in {year}"
            )
        merge_pending(txn)
    return warehouse.snapshot()


def ensure_customer_mart(
    warehouse: Warehouse, exports: Exports, year: int, run_time: datetime = RUN_TIME
) -> bool:
    """Ensure the mart exists with customer keys on its facts. Return True if they were added."""
    had_customer_key = facts.has_customer_key(warehouse.snapshot())
    if FACT_SALES not in warehouse:
        with warehouse.change() as txn:
            txn.create(FACT_SALES.with_fields(CUSTOMER_KEY))
            rebuild_mart(txn, exports, exports.sales, year, run_time)
    elif not facts.has_customer_key(ensure_mart(warehouse, exports, year)):
        with warehouse.change() as txn:
            backfill_customers(txn, exports, run_time)
    return not had_customer_key


def backfill_customers(
    txn: WarehouseTransaction, exports: Exports, run_time: datetime
) -> None:
    """Load missing customers and backfill customer keys on existing fact rows."""
    facts.track_customers(txn, exports.customers, run_time)
    facts.backfill_customers(txn, facts.transactions(exports.sales))


def sync_mart(txn: WarehouseTransaction, exports: Exports, run_time: datetime) -> None:
    """Sync the mart from full source tables rather than feeds, preserving surrogate keys.

    Upsert every dimension row that a rebuild would produce and append new facts.
    Existing facts and rows deleted from the source are left unchanged.
    """
    dimension_dfs = _build_catalog_dimensions(exports)
    if facts.has_customer_key(txn):
        dimension_dfs[DIM_CUSTOMER] = apply_defaults(
            exports.customers, DIM_CUSTOMER, run_time
        )
    run_concurrently(
        txn.spark,
        *(
            partial(upserts.merge_into, txn, table, df)
            for table, df in dimension_dfs.items()
        ),
        partial(upserts.edit_tree, txn, exports.categories, exports.categories),
    )
    facts.append_facts(txn, facts.transactions(exports.sales))
    history.record_load(txn, run_time)


def extend_mart_years(txn: WarehouseTransaction, sales: DataFrame) -> None:
    """Extend the calendar and fact table to every year in ``sales``, preserving existing keys."""
    mart_period = facts.get_period(txn)
    sales_period = dimensions.years_with_sales(sales)
    if sales_period is None or (
        mart_period.first <= sales_period.first
        and sales_period.last <= mart_period.last
    ):
        return
    dimensions.extend_calendar(txn, sales_period)
    facts.set_period(
        txn,
        Period(
            min(mart_period.first, sales_period.first),
            max(mart_period.last, sales_period.last),
        ),
    )
    facts.append_facts(
        txn, facts.transactions(sales).filter(~mart_period.covers("sale_date"))
    )


def update_mart(
    txn: WarehouseTransaction, exports: Exports, run_time: datetime = RUN_TIME
) -> None:
    """Apply the three change feeds in dependency order: stores and categories, products, sales.

    This lets a record reference rows inserted by an earlier feed.
    """
    run_concurrently(
        txn.spark,
        lambda: upserts.upsert_stores(txn, exports.catalog_edits),
        lambda: upserts.upsert_categories(
            txn, exports.catalog_edits, exports.categories
        ),
    )
    upserts.upsert_products(
        txn, exports.product_feed, txn.read(DIM_STORE), txn.read(DIM_CATEGORY)
    )
    _add_new_customers(txn, exports, run_time)
    facts.append_deliveries(txn, exports, exports.sales_feed)
    history.record_load(txn, run_time)


def _build_catalog_dimensions(exports: Exports) -> dict[Table, DataFrame]:
    return {
        DIM_STORE: dimensions.build_store_dimension(exports.stores),
        DIM_CATEGORY: dimensions.build_category_dimension(exports.categories),
        DIM_PRODUCT: product_dimension_rows(exports),
    }


def _add_new_customers(
    txn: WarehouseTransaction, exports: Exports, run_time: datetime
) -> None:
    if facts.has_customer_key(txn):
        load_customers = partial(
            facts.track_customers, txn, exports.customers, run_time
        )
        txn.once(DIM_CUSTOMER.name, load_customers)
