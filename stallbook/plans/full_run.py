"""Nightly pipeline that builds the mart, summaries and standard reports from the exports."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.baskets.top_pairs import basket_pairs
from stallbook.catalog import prices, stock
from stallbook.catalog.live import open_live_tables
from stallbook.defaults import MONTH, RUN_TIME, YEAR
from stallbook.functions.dates import Period
from stallbook.mart.loads import rebuild_mart
from stallbook.mart.tables import MART_TABLES
from stallbook.operators.counts import count_table_rows
from stallbook.operators.joins import union_all
from stallbook.sales import reports
from stallbook.sales.star import SalesStar
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction
from stallbook.staging import offers
from stallbook.staging.loads import (
    UNREADABLE_IMPORTS,
    get_staging_queue,
    quarantine_unreadable,
)
from stallbook.summaries import refresh
from stallbook.summaries.tables import (
    MONTHLY_STORE_CATEGORY_SALES,
    MONTHLY_STORE_SALES,
    STORE_CATEGORY_INVENTORY,
    SUMMARIES,
)

ReportBuilders = dict[str, Callable[[], DataFrame]]


def warehouse_full_run(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
    run_id: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Atomically publish the mart, summaries and standard reports, and return their row counts.

    Readers see the previous version until the run completes. Restarting with the same ``run_id``
    reuses completed outputs and computes only the remaining ones.
    """
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    with warehouse.change(run_id) as txn:
        mart_report_names, operational_report_names = run_concurrently(
            spark,
            lambda: _write_mart_outputs(txn, exports, year, month, run_time),
            lambda: _write_operational_outputs(txn, exports),
        )
    outputs = {
        "mart": [table.name for table in MART_TABLES],
        "summary": [table.name for table in SUMMARIES],
        "report": [*operational_report_names, *mart_report_names],
    }
    snapshot = warehouse.snapshot()
    return union_all(
        count_table_rows(snapshot.read, names).select(
            F.col("table_name").alias("output_name"),
            F.lit(kind).alias("kind"),
            "row_count",
        )
        for kind, names in outputs.items()
    )


def get_operational_reports(exports: Exports, staging: DataFrame) -> ReportBuilders:
    """Return builders for the standard reports on the operational tables, keyed by name."""
    products = exports.products
    stores = exports.stores
    categories = exports.categories
    inventory = exports.inventory
    return {
        "store_inventory_value": lambda: stock.store_inventory_value(
            products, stores, inventory
        ),
        "pending_imports": lambda: offers.parse_pending_imports(staging),
        "store_price_rank": lambda: prices.rank_store_products_by_price(
            products, stores
        ),
        "category_price_neighbors": lambda: prices.get_category_price_neighbors(
            products, categories
        ),
        "product_entry_order": lambda: prices.rank_products_by_creation_time(
            products, stores
        ),
        "inventory_moving_average": lambda: stock.inventory_moving_average(inventory),
        "cumulative_inventory_value": lambda: stock.cumulative_inventory_value(
            products, stores, inventory
        ),
        "large_store_products": lambda: prices.large_store_products(products, stores),
        "above_category_average": lambda: prices.above_category_average(
            products, categories
        ),
        "clean_imports": lambda: offers.clean_offers(
            offers.validate_pending_offers(staging)
        ),
        "inventory_rollup": lambda: stock.inventory_rollup(
            products, stores, categories, inventory
        ),
    }


def get_sales_reports(star: SalesStar, month: Period) -> ReportBuilders:
    """Return builders for the standard reports on the mart's sales, keyed by name."""
    return {
        "basket_pairs": lambda: basket_pairs(star),
        "monthly_category_sales": lambda: reports.monthly_category_sales(star),
        "top_products": lambda: reports.top_products(star.during(month)),
        "month_summary": lambda: reports.month_summary(star.during(month)),
        "store_monthly_growth": lambda: reports.store_monthly_growth(star),
        "category_average_price": lambda: reports.category_average_price(star),
        "weekday_sales": lambda: reports.weekday_sales(star),
        "price_versus_volume": lambda: reports.price_versus_volume(star),
        "revenue_forecast": lambda: reports.revenue_forecast(star),
        "store_cumulative_revenue": lambda: reports.store_cumulative_revenue(star),
    }


def _write_operational_outputs(
    txn: WarehouseTransaction, exports: Exports
) -> list[str]:
    staging = get_staging_queue(txn, exports)
    table_writers = {
        MONTHLY_STORE_SALES.name: partial(
            refresh.recompute_monthly_store_sales, txn, exports
        ),
        STORE_CATEGORY_INVENTORY.name: partial(
            refresh.recompute_store_category_inventory, txn, exports, exports.products
        ),
        UNREADABLE_IMPORTS: partial(quarantine_unreadable, txn, staging),
    }
    return _write(txn, table_writers, get_operational_reports(exports, staging))


def _write_mart_outputs(
    txn: WarehouseTransaction,
    exports: Exports,
    year: int,
    month: int,
    run_time: datetime,
) -> list[str]:
    rebuild_mart(txn, exports, exports.sales, year, run_time)
    star = SalesStar.from_mart(txn)
    write_summary = partial(refresh.recompute_monthly_store_category_sales, txn, star)
    table_writers = {MONTHLY_STORE_CATEGORY_SALES.name: write_summary}
    return _write(
        txn, table_writers, get_sales_reports(star, Period.months(year, month))
    )


def _write(
    txn: WarehouseTransaction,
    table_writers: dict[str, Callable[[], None]],
    report_builders: ReportBuilders,
) -> list[str]:
    """Write the reports and tables this run has not yet written, and return all report names."""

    def write_report(name: str) -> None:
        df = report_builders[name]()
        txn.replace(Table.like(name, df), df)

    writers = table_writers | {
        name: partial(write_report, name) for name in report_builders
    }
    run_concurrently(
        txn.spark,
        *(partial(txn.once, name, writer) for name, writer in writers.items()),
    )
    return list(report_builders)
