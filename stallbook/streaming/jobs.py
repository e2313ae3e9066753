"""Streaming jobs, each reading one exported table as a file stream.

A job processes the files that arrived since its last run on the same warehouse and returns its
output table. If ``every`` is set to a trigger interval, it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog.live import open_live_tables
from stallbook.catalog.views import (
    category_names,
    listings_with_store_and_category,
    store_names,
)
from stallbook.defaults import YEAR
from stallbook.mart.jobs import dim_product_load
from stallbook.mart.pending import read_current_products
from stallbook.mart.tables import DIM_PRODUCT
from stallbook.sales.star import SalesStar
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.tables import INVENTORY, PRODUCT_FEED, SALES, SALES_FEED, STAGING
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse
from stallbook.staging import offers
from stallbook.staging.loads import quarantine_unreadable
from stallbook.streaming import dashboards, live_facts, live_products
from stallbook.streaming.runner import FILES_PER_BATCH, BatchStep, run_stream

LIVE_CLEANED_IMPORTS = "live_cleaned_imports"


def stream_clean_imports(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean staged offers as they arrive and quarantine unparseable ones."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)

    def process_batch(txn: WarehouseTransaction, staging: DataFrame) -> None:
        cleaned = offers.clean_offers(offers.validate_pending_offers(staging))
        run_concurrently(
            spark,
            lambda: txn.append(Table.like(LIVE_CLEANED_IMPORTS, cleaned), cleaned),
            lambda: quarantine_unreadable(txn, staging),
        )

    snapshot = _run_table_stream(
        exports, STAGING, warehouse, LIVE_CLEANED_IMPORTS, process_batch, every
    )
    return snapshot.read(LIVE_CLEANED_IMPORTS)


def stream_fact_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Stream the sales feed into the fact table, deduplicated by transaction id."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)

    def process_batch(txn: WarehouseTransaction, feed: DataFrame) -> None:
        listings = listings_with_store_and_category(
            exports.products, exports.stores, exports.categories
        )
        products = listings.select("product_id", "store_id", "category_id")
        live_facts.load_deliveries(txn, feed, products, year)

    snapshot = _run_table_stream(
        exports, SALES_FEED, warehouse, live_facts.LIVE_FACTS.name, process_batch, every
    )
    return live_facts.read_current_facts(snapshot).drop("delivery_id", "sale_month")


def stream_dim_product_upsert(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert product feed records into the product dimension as they arrive."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    dim_product_load(spark, source_dir, warehouse_dir=warehouse.folder)

    def process_batch(txn: WarehouseTransaction, feed: DataFrame) -> None:
        name_lookups = store_names(exports.stores), category_names(exports.categories)
        live_products.merge_product_changes(txn, feed, *name_lookups)

    snapshot = _run_table_stream(
        exports, PRODUCT_FEED, warehouse, DIM_PRODUCT.name, process_batch, every
    )
    return read_current_products(snapshot).select(DIM_PRODUCT.columns)


def stream_monthly_store_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each store's monthly totals as sales arrive."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    table = dashboards.LIVE_STORE_SALES

    def process_batch(txn: WarehouseTransaction, sales: DataFrame) -> None:
        dashboards.add_store_sales(txn, sales, exports.products, exports.stores)

    return _run_table_stream(
        exports, SALES, warehouse, table.name, process_batch, every
    ).read(table)


def stream_top_products(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
    year: int = YEAR,
    k: int = 10,
) -> DataFrame:
    """Update each month's top-selling products as sales arrive."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    table = dashboards.LIVE_TOP_PRODUCTS

    def process_batch(txn: WarehouseTransaction, sales: DataFrame) -> None:
        dashboards.add_product_sales(
            txn, SalesStar.from_exports(exports, year, sales), k
        )

    return _run_table_stream(
        exports, SALES, warehouse, table.name, process_batch, every
    ).read(table)


def stream_stock_trend(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each product's latest stock level and moving average as inventory records arrive."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    name = dashboards.LIVE_STOCK.name
    return dashboards.stock_trend(
        _run_table_stream(
            exports, INVENTORY, warehouse, name, dashboards.add_stock_records, every
        )
    )


def _run_table_stream(
    exports: Exports,
    source: Table,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None,
) -> Snapshot:
    run_stream(exports.stream(source, FILES_PER_BATCH), warehouse, name, step, every)
    return warehouse.snapshot()
