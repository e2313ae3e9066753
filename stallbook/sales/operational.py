"""Sales queries that read the operational tables directly, bypassing the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.views import (
    listings,
    listings_with_store_and_category,
    store_names,
)
from stallbook.functions.dates import Period, month_start
from stallbook.functions.money import MONEY_TOTAL, money_sum, sale_amount
from stallbook.operators.joins import sum_amounts, lookup, lookup_with_preaggregation
from stallbook.sources.exports import Exports


def get_catalog_matched_sales(
    exports: Exports, period: Period, *product_columns: str
) -> DataFrame:
    """Return the period's sales whose product, store and category exist, with listing columns."""
    matched_listings = listings_with_store_and_category(
        exports.products, exports.stores, exports.categories
    )
    return lookup(
        exports.sales.filter(period.covers("sale_date")),
        matched_listings.select("product_id", *product_columns),
        "product_id",
        spread_by="id",
    )


def store_month_totals(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Sum ``sales``, ``units`` and ``revenue`` by store and month over all dates and categories."""
    amount_cols = ["sales", "units", "revenue"]
    line_items = sales.select(
        "product_id",
        month_start("sale_date").alias("sale_month"),
        F.lit(1).alias("sales"),
        F.col("quantity_sold").alias("units"),
        sale_amount().alias("revenue"),
    )
    product_stores = listings(products).select("product_id", "store_id")
    store_sales = lookup_with_preaggregation(
        line_items, product_stores, "product_id", amount_cols
    ).drop("product_id")
    return (
        sum_amounts(store_sales, amount_cols)
        .withColumn("revenue", F.col("revenue").cast(MONEY_TOTAL))
        .join(store_names(stores), "store_id")
    )


def monthly_store_revenue(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate revenue by store name and month, combining stores that share a name."""
    return (
        store_month_totals(sales, products, stores)
        .groupBy(F.col("store_name").alias("name"), F.col("sale_month").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )
