"""Daily pipeline that propagates sales, listing and deletion feeds to the mart and summaries."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import jobs as catalog
from stallbook.catalog.live import LIVE_TABLES, LiveTables, ensure_stored
from stallbook.defaults import RUN_TIME, YEAR
from stallbook.functions.money import MONEY_TOTAL, sale_amount
from stallbook.mart.jobs import mart_rebuild
from stallbook.mart.tables import MART_TABLES
from stallbook.operators.joins import union_all
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Warehouse
from stallbook.summaries.jobs import refresh_summaries
from stallbook.summaries.refresh import add_sales
from stallbook.summaries.tables import SUMMARIES


def live_warehouse_run(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the feeds to the live tables, rebuild downstream tables and return before/after totals.

    Sales are applied first, then listings, then store and category deletions. Each step commits
    independently and is idempotent, so an interrupted run can safely be rerun.
    """
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    path_kwargs = {"source_dir": source_dir, "warehouse_dir": warehouse.folder}

    def rebuild_and_compute_totals(stage: str) -> DataFrame:
        mart_rebuild(spark, **path_kwargs, year=year, run_time=run_time)
        refresh_summaries(spark, **path_kwargs, year=year)
        live_tables = LiveTables.of(warehouse.snapshot(), exports)
        return compute_table_totals(live_tables).select(
            F.lit(stage).alias("stage"), "*"
        )

    with warehouse.change() as txn:
        run_concurrently(
            spark, *(partial(ensure_stored, txn, exports, t) for t in LIVE_TABLES)
        )
    totals_before = rebuild_and_compute_totals("before")
    with warehouse.change() as txn:
        add_sales(txn, exports, exports.sales_feed)
    catalog.products_insert(spark, **path_kwargs, run_time=run_time)
    catalog.store_cascade_delete(spark, **path_kwargs)
    catalog.category_subtree_delete(spark, **path_kwargs)
    return totals_before.union(rebuild_and_compute_totals("after"))


def compute_table_totals(live_tables: LiveTables) -> DataFrame:
    """Return the ``row_count`` and amount ``total`` of each live, mart and summary table."""
    amount_cols: dict[str, Column | str] = {
        "products": "price",
        "inventory": "quantity",
        "sales_transactions": sale_amount(),
        "dim_product": "price",
        "fact_sales": "total_amount",
        "store_category_inventory": "total_value",
        "monthly_store_sales": "total_revenue",
        "monthly_store_category_sales": "total_revenue",
    }
    tables = {table.name: live_tables.read(table) for table in LIVE_TABLES}
    tables |= {
        table.name: live_tables.snapshot.read(table)
        for table in (*MART_TABLES, *SUMMARIES)
    }
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(amount_cols.get(name, F.lit(None))).cast(MONEY_TOTAL).alias("total"),
        )
        for name, df in tables.items()
    )
