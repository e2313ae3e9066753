"""Summary jobs that run on an export directory and return results from the materialized tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog.live import open_live_tables
from stallbook.defaults import YEAR
from stallbook.functions.dates import month_number
from stallbook.mart.tables import FACT_SALES
from stallbook.operators.counts import count_table_rows
from stallbook.sales.star import SalesStar
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Warehouse
from stallbook.summaries import refresh
from stallbook.summaries.tables import (
    MONTHLY_STORE_CATEGORY_SALES,
    MONTHLY_STORE_SALES,
    STORE_CATEGORY_INVENTORY,
    SUMMARIES,
)


def store_category_inventory(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize inventory per store and category and return it by descending total value."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    summary = _write_inventory_summary(warehouse, exports, exports.products)
    return summary.orderBy(F.desc("total_value"), "store_id", "category_id")


def store_category_inventory_refresh(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the inventory summary with feed prices and statuses; return old and new values."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    if STORE_CATEGORY_INVENTORY not in warehouse:
        _write_inventory_summary(warehouse, exports, exports.products)
    join_keys = ["store_id", "category_id"]
    stale = warehouse.read(STORE_CATEGORY_INVENTORY)
    refreshed = _write_inventory_summary(
        warehouse,
        exports,
        refresh.apply_price_and_status_updates(exports.products, exports.product_feed),
    )
    return stale.select(*join_keys, F.col("total_value").alias("stale_value")).join(
        refreshed.drop("store_name", "category_name"), join_keys, "full"
    )


def monthly_store_sales(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize monthly sales per store and return them ordered by store name."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.change() as txn:
        refresh.recompute_monthly_store_sales(txn, Exports(spark, source_dir))
    return warehouse.read(MONTHLY_STORE_SALES).orderBy(
        "store_name", "sale_month", "store_id"
    )


def monthly_store_sales_refresh(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load feed sales, incrementally refresh the monthly summary and return old and new revenue."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    if MONTHLY_STORE_SALES not in warehouse:
        with warehouse.change() as txn:
            refresh.recompute_monthly_store_sales(txn, exports)
    with warehouse.change() as txn:
        refresh.add_sales(txn, exports, exports.sales_feed)

    join_keys = ["store_id", "sale_month"]
    stale = warehouse.read(MONTHLY_STORE_SALES)
    with warehouse.change() as txn:
        refresh.catch_up_monthly_store_sales(txn, exports)
    return (
        warehouse.read(MONTHLY_STORE_SALES)
        .join(
            stale.select(*join_keys, F.col("total_revenue").alias("stale_revenue")),
            join_keys,
            "left",
        )
        .select(*MONTHLY_STORE_SALES.columns, "stale_revenue")
    )


def monthly_store_category_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Return mart sales per store, category and month, materializing the summary if missing."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    summary = _get_or_create_mart_summary(warehouse, exports, year)
    return summary.orderBy(
        "store_name", "category_name", "year", month_number("month_name")
    )


def store_sales_lookup(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    store_name: str | None = None,
) -> DataFrame:
    """Look up one store in the mart summary, defaulting to the store with the lowest id."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    if store_name is None:
        store_name = exports.stores.agg(F.min_by("name", "id")).first()[0]
    return (
        _get_or_create_mart_summary(warehouse, exports, year)
        .filter(F.col("store_name") == store_name)
        .orderBy("year", "month_name", "category_name")
    )


def refresh_summaries(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Recompute all three summaries in one transaction and return their row counts."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    star = _load_sales_star(warehouse, exports, year)
    with warehouse.change() as txn:
        run_concurrently(
            spark,
            lambda: refresh.recompute_store_category_inventory(
                txn, exports, exports.products
            ),
            lambda: refresh.recompute_monthly_store_sales(txn, exports),
            lambda: refresh.recompute_monthly_store_category_sales(txn, star),
        )
    return count_table_rows(
        warehouse.snapshot().read, (summary.name for summary in SUMMARIES)
    )


def _write_inventory_summary(
    warehouse: Warehouse, exports: Exports, products: DataFrame
) -> DataFrame:
    with warehouse.change() as txn:
        refresh.recompute_store_category_inventory(txn, exports, products)
    return warehouse.read(STORE_CATEGORY_INVENTORY)


def _get_or_create_mart_summary(
    warehouse: Warehouse, exports: Exports, year: int
) -> DataFrame:
    """Read the mart summary, materializing it first if it does not exist."""
    if MONTHLY_STORE_CATEGORY_SALES not in warehouse:
        with warehouse.change() as txn:
            star = _load_sales_star(warehouse, exports, year)
            refresh.recompute_monthly_store_category_sales(txn, star)
    return warehouse.read(MONTHLY_STORE_CATEGORY_SALES)


def _load_sales_star(warehouse: Warehouse, exports: Exports, year: int) -> SalesStar:
    """Load the sales star schema from the mart, falling back to the operational tables."""
    if FACT_SALES in warehouse:
        return SalesStar.open(exports.spark, exports.folder, warehouse.folder, year)
    return SalesStar.from_exports(exports, year)
