"""Catalog jobs, each run on a directory of exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog import changes, layouts, new_listings, prices, stock, tree
from stallbook.catalog.live import open_live_tables
from stallbook.defaults import MONTH, RUN_TIME, YEAR
from stallbook.functions.dates import Period
from stallbook.operators.counts import count_table_rows
from stallbook.operators.joins import union_all
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Warehouse


def store_price_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each store's active products by price, using both rank and dense rank."""
    exports = Exports(spark, source_dir)
    return prices.rank_store_products_by_price(exports.products, exports.stores)


def product_entry_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each store's products by creation time, oldest first."""
    exports = Exports(spark, source_dir)
    return prices.rank_products_by_creation_time(exports.products, exports.stores)


def category_price_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each active product with the previous and next price in its category."""
    exports = Exports(spark, source_dir)
    return prices.get_category_price_neighbors(exports.products, exports.categories)


def large_store_products(
    spark: SparkSession, source_dir: str, *, more_than: int = 3
) -> DataFrame:
    """Return all products of stores whose active product count exceeds ``more_than``."""
    exports = Exports(spark, source_dir)
    return prices.large_store_products(exports.products, exports.stores, more_than)


def above_category_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products priced above their category average, those furthest above it first."""
    exports = Exports(spark, source_dir)
    return prices.above_category_average(exports.products, exports.categories)


def store_inventory_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the value of each store's active inventory at list prices."""
    exports = Exports(spark, source_dir)
    return stock.store_inventory_value(
        exports.products, exports.stores, exports.inventory
    )


def inventory_rollup(
    spark: SparkSession,
    source_dir: str,
    *,
    all_stores: str = stock.ALL_STORES,
    all_categories: str = stock.ALL_CATEGORIES,
) -> DataFrame:
    """Roll up active inventory by store and category, with subtotals and a grand total."""
    exports = Exports(spark, source_dir)
    return stock.inventory_rollup(
        exports.products,
        exports.stores,
        exports.categories,
        exports.inventory,
        all_stores,
        all_categories,
    )


def inventory_moving_average(
    spark: SparkSession, source_dir: str, *, length: int = stock.MOVING_AVERAGE_RECORDS
) -> DataFrame:
    """Compute the moving average of each product's inventory quantity over ``length`` records."""
    return stock.inventory_moving_average(Exports(spark, source_dir).inventory, length)


def cumulative_inventory_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the running total of inventory value across each store's products."""
    exports = Exports(spark, source_dir)
    return stock.cumulative_inventory_value(
        exports.products, exports.stores, exports.inventory
    )


def stock_cover(
    spark: SparkSession, source_dir: str, *, year: int = YEAR, month: int = MONTH
) -> DataFrame:
    """Compute each active product's days of supply at the given month's sales rate."""
    exports = Exports(spark, source_dir)
    return stock.compute_days_of_supply(
        exports.products, exports.inventory, exports.sales, Period.months(year, month)
    )


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each category's path to its root, detecting cycles and incorrect stored levels."""
    return tree.build_category_paths(Exports(spark, source_dir).categories)


def operational_load(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the six operational tables atomically; return read, invalid and stored row counts."""
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    invalid_counts = changes.load_operational_tables(warehouse, exports)
    invalid_map = F.create_map(
        *(F.lit(part) for entry in invalid_counts.items() for part in entry)
    )
    read_counts = count_table_rows(exports.read, invalid_counts).toDF(
        "table_name", "rows_read"
    )
    stored_counts = count_table_rows(warehouse.snapshot().read, invalid_counts).toDF(
        "table_name", "rows_stored"
    )
    invalid_count_col = invalid_map[F.col("table_name")].cast("bigint")
    return read_counts.withColumn("rows_broken", invalid_count_col).join(
        stored_counts, "table_name"
    )


def products_insert(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert feed listings that have no product id yet, and return each listing's outcome."""
    exports = Exports(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    messages = exports.product_feed.filter(F.col("product_id").isNull())
    with warehouse.change() as txn:
        new_listings.insert_listings(txn, exports, messages, run_time)
    return new_listings.get_listing_outcomes(warehouse.snapshot())


def store_cascade_delete(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Cascade-delete the requested stores, and return a log of every deleted row."""
    exports = Exports(spark, source_dir)
    requests = exports.catalog_edits.filter(F.col("edit_kind") == "delete_store")
    with Warehouse(spark, warehouse_dir).change() as txn:
        return changes.delete_stores(txn, exports, requests.select("store_id"))


def category_subtree_delete(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested category subtrees, except those still referenced by a product."""
    exports = Exports(spark, source_dir)
    requests = exports.catalog_edits.filter(F.col("edit_kind") == "delete_category")
    with Warehouse(spark, warehouse_dir).change() as txn:
        return changes.delete_categories(txn, exports, requests.select("category_id"))


def catalog_clustered_write(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write clustered copies of products and inventory, and return totals per lookup id."""
    live, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    layouts.write_layouts(warehouse, live)
    snapshot = warehouse.snapshot()
    return union_all(layout.totals(snapshot) for layout in layouts.LAYOUTS)
