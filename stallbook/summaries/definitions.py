"""Aggregations that define the summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.stock import compute_stock_totals
from stallbook.catalog.views import category_names, store_names
from stallbook.functions.dates import month_name
from stallbook.operators.joins import sum_amounts, lookup
from stallbook.sales.operational import store_month_totals
from stallbook.sales.star import SalesStar

MONTHLY_STORE_MEASURES = {
    "sales": "total_transactions",
    "units": "total_items_sold",
    "revenue": "total_revenue",
}


def store_category_inventory(
    products: DataFrame, stores: DataFrame, categories: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Aggregate the count, units and value of stocked active products by store and category."""
    totals = compute_stock_totals(products, inventory, "store_id", "category_id")
    with_store_names = totals.join(store_names(stores), "store_id")
    return lookup(
        with_store_names,
        category_names(categories),
        "category_id",
        spread_by="store_id",
    )


def monthly_store_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate transactions, units and revenue by store and month from the operational tables."""
    return store_month_totals(sales, products, stores).withColumnsRenamed(
        MONTHLY_STORE_MEASURES
    )


def monthly_store_category_sales(star: SalesStar) -> DataFrame:
    """Aggregate mart sales by store name, category name and month, sorted for store lookups.

    Sales are pre-aggregated by surrogate key, so the long names are only shuffled for range
    partitioning. That shuffle also co-locates stores and categories that share a name.
    """
    totals_by_key = star.totals("store_key", "category_key", "sale_month")
    name_lookups = {
        "category_key": star.categories.select("category_key", "category_name"),
        "store_key": star.stores.select("store_key", "store_name"),
    }
    for join_key, dimension in name_lookups.items():
        totals_by_key = totals_by_key.join(dimension, join_key)
    sort_cols = ["store_name", "category_name", "sale_month"]
    measure_cols = ["sales", "units", "revenue"]
    totals = sum_amounts(
        totals_by_key.select(*sort_cols, *measure_cols).repartitionByRange(*sort_cols),
        measure_cols,
    )
    return totals.sortWithinPartitions(*sort_cols).select(
        "store_name",
        "category_name",
        F.year("sale_month").alias("year"),
        month_name("sale_month").alias("month_name"),
        F.col("revenue").alias("total_revenue"),
        F.col("units").alias("total_items"),
        F.col("sales").alias("transaction_count"),
    )
