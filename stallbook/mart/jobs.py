"""Mart jobs, each run on a folder of exports.

A job that changes or reads a stored table first loads it if the warehouse does not have it yet.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog.live import open_live_tables
from stallbook.catalog.views import category_names, store_names
from stallbook.defaults import MONTH, RUN_TIME, UPDATE_TIME, YEAR
from stallbook.functions.dates import Period
from stallbook.mart import audits, dimensions, facts, loads, upserts
from stallbook.mart.pending import read_current_products, merge_pending
from stallbook.mart.tables import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    FACT_SALES,
    MART_TABLES,
)
from stallbook.operators.counts import count_table_rows
from stallbook.operators.keys import get_max_key
from stallbook.operators.merge import apply_defaults
from stallbook.sales import reports
from stallbook.sales.star import SalesStar
from stallbook.session import run_concurrently
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import Warehouse

_SOURCE_IDS = ("product_id", "store_id", "category_id")

# The reports that have no period of their own, and so grow with the mart.
_ALL_TIME_REPORTS = (
    reports.monthly_category_sales,
    reports.category_average_price,
    reports.weekday_sales,
    reports.price_versus_volume,
)


def dim_time_load(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Store the year's calendar, then widen it to all years that have sales."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    with warehouse.change() as change:
        dimensions.extend_calendar(change, Period.year(year))
        if sold := dimensions.years_with_sales(shop.sales):
            dimensions.extend_calendar(change, sold)
    return warehouse.read(DIM_TIME)


def dim_store_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Give every store its row and key in the store dimension."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    rows = dimensions.build_store_dimension(shop.stores)
    return _load_dimension_if_missing(warehouse, DIM_STORE, rows)


def dim_category_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Give every category its row and key in the category dimension, beside its parent's name."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    rows = dimensions.build_category_dimension(shop.categories)
    return _load_dimension_if_missing(warehouse, DIM_CATEGORY, rows)


def dim_product_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Give every product its row and key in the product dimension, with store and category."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    _load_dimension_if_missing(
        warehouse, DIM_PRODUCT, loads.product_dimension_rows(shop)
    )
    return read_current_products(warehouse.snapshot()).select(DIM_PRODUCT.columns)


def dim_customer_load(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Give every registered customer a row and key in the customer dimension."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    rows = apply_defaults(shop.customers, DIM_CUSTOMER, run_time)
    return _load_dimension_if_missing(warehouse, DIM_CUSTOMER, rows)


def dim_store_upsert(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply store edits to the store dimension, and show what happened to each store."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    dim_store_load(spark, source_dir, warehouse_dir=warehouse.folder)
    return _merge(warehouse, DIM_STORE, upserts.upsert_stores, shop.catalog_edits)


def dim_category_upsert(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply category edits to the category dimension, and show which categories are new."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    dim_category_load(spark, source_dir, warehouse_dir=warehouse.folder)
    merged = _merge(
        warehouse,
        DIM_CATEGORY,
        upserts.upsert_categories,
        shop.catalog_edits,
        shop.categories,
    )
    return merged.withColumn("is_new", F.col("merge_result") == "inserted").drop(
        "merge_result"
    )


def dim_product_upsert(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the product feed to the product dimension, and show what happened to each product."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    dim_product_load(spark, source_dir, warehouse_dir=warehouse.folder)
    names = store_names(shop.stores), category_names(shop.categories)
    return _merge(
        warehouse, DIM_PRODUCT, upserts.upsert_products, shop.product_feed, *names
    )


def dim_customer_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = UPDATE_TIME,
) -> DataFrame:
    """Apply the customer feed to the customer dimension, and show what happened to each account."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    before = dim_customer_load(spark, source_dir, warehouse_dir=warehouse.folder)
    upsert = partial(upserts.upsert_customers, run_time=run_time)
    merged = _merge(warehouse, DIM_CUSTOMER, upsert, shop.customer_feed)
    old_keys = before.select(
        "customer_id", F.col(DIM_CUSTOMER.key).alias("previous_key")
    )
    return merged.join(old_keys, "customer_id", "left").select(
        *merged.columns, "previous_key"
    )


def mart_rebuild(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    run_id: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the whole mart afresh in place of any earlier one, and count each table's rows."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    with warehouse.change(run_id) as change:
        loads.rebuild_mart(change, shop, shop.sales, year, run_time)
    return count_table_rows(
        warehouse.snapshot().read, (table.name for table in MART_TABLES)
    )


def mart_row_counts(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Count the rows of the mart as it stands, and total its facts, without changing it."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    mart = loads.ensure_mart(warehouse, shop, year)
    return audits.summarize_tables(mart)


def fact_sales_load(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Rebuild the mart, and list its facts with the source ids that their keys stand for."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    with warehouse.change() as change:
        loads.rebuild_mart(change, shop, shop.sales, year)
    mart = warehouse.snapshot()
    traced = facts.with_natural_keys(
        mart.read(FACT_SALES), mart, DIM_CATEGORY, DIM_STORE, DIM_PRODUCT
    )
    return traced.select(*FACT_SALES.columns, *_SOURCE_IDS).drop(
        FACT_SALES.partition_by
    )


def fact_sales_rejects(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Store and list the sales that the mart has no place for, with the reason for each."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    rejects = facts.rejected_sales(
        shop.sales, shop.products, shop.stores, shop.categories, Period.year(year)
    )
    with warehouse.change() as change:
        return change.replace(Table.like("rejected_sales", rejects), rejects)


def fact_sales_append(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Add the feed's new transactions to the fact, and list the facts that were added."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    loads.ensure_mart(warehouse, shop, year)
    with warehouse.change() as change:
        added = facts.append_deliveries(change, shop, shop.sales_feed)
    return facts.with_natural_keys(
        added, change, DIM_CATEGORY, DIM_STORE, DIM_PRODUCT
    ).select(
        "sales_key",
        "transaction_id",
        *_SOURCE_IDS,
        "sale_date",
        "quantity_sold",
        "unit_price",
        "total_amount",
    )


def fact_customer_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Give all facts their customer key, which later loads keep up; show how many have one."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    if not loads.ensure_customer_mart(warehouse, shop, year, run_time):
        with warehouse.change() as change:
            loads.backfill_customers(change, shop, run_time)
    return audits.customer_coverage(warehouse.snapshot())


def mart_incremental_load(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply all feeds to the mart at once, and set old against new sales by store and category."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    loads.ensure_mart(warehouse, shop, year)
    with warehouse.change() as change:
        loads.update_mart(change, shop, run_time)
    return audits.growth_since_rebuild(warehouse.snapshot())


def mart_sync(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    run_time: datetime = UPDATE_TIME,
) -> DataFrame:
    """Update the mart from a newer full export, keeping its keys and history; count its rows."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    loads.ensure_mart(warehouse, shop, year)
    with warehouse.change() as change:
        loads.sync_mart(change, shop, run_time)
    return audits.summarize_tables(warehouse.snapshot())


def mart_history_backfill(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Widen the mart to all years with sales, store the all-time reports, and show each month."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    loads.ensure_mart(warehouse, shop, year)

    def store(report: Callable[[SalesStar], DataFrame]) -> None:
        rows = report(SalesStar.from_mart(change))
        change.replace(Table.like(report.__name__, rows), rows)

    with warehouse.change() as change:
        loads.extend_mart_years(change, shop.sales)
        run_concurrently(
            spark, *(partial(store, report) for report in _ALL_TIME_REPORTS)
        )
    return audits.months(warehouse.snapshot())


def fact_preview(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    rows: int = 5,
) -> DataFrame:
    """Spell out the first few facts, to check a load by eye."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    mart = loads.ensure_mart(warehouse, shop, year)
    return audits.preview(mart, rows)


def fact_clustered_write(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
) -> DataFrame:
    """Store the fact by month and store, and total one month per day and store from its files."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    mart = loads.ensure_mart(warehouse, shop, year)
    in_month = SalesStar.from_mart(mart).during(Period.months(year, month))
    return in_month.totals("sale_date", "store_id").select(
        "sale_date", "store_id", "sales", "revenue"
    )


def source_mart_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Hold the mart against the operational sales, store by store and month by month."""
    shop, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    mart = loads.ensure_mart(warehouse, shop, year)
    return audits.reconcile(mart, shop.sales, shop.products, shop.stores)


def _load_dimension_if_missing(
    warehouse: Warehouse, dimension: Table, rows: DataFrame
) -> DataFrame:
    """Load a dimension unless it is stored: numbering it anew would mislead the facts."""
    if dimension not in warehouse:
        with warehouse.change() as change:
            dimensions.load_dimension(change, dimension, rows)
    return warehouse.read(dimension).select(dimension.columns)


def _merge(
    warehouse: Warehouse,
    dimension: Table,
    upsert: Callable[..., DataFrame],
    *inputs: DataFrame,
) -> DataFrame:
    with warehouse.change() as change:
        merge_pending(change)
        last_old_key = get_max_key(change.read(dimension), dimension.key)
        applied = upsert(change, *inputs)
    return upserts.with_merge_result(
        dimension, warehouse.read(dimension), applied, last_old_key
    )
