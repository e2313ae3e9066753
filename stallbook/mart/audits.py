"""Post-load audit and reconciliation queries for the sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import MONEY_TOTAL, money_sum
from stallbook.mart.facts import RELOADED_THROUGH
from stallbook.mart.tables import (
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    FACT_SALES,
    MART_TABLES,
)
from stallbook.operators.counts import count_table_rows
from stallbook.sales.operational import store_month_totals
from stallbook.sales.star import SalesStar
from stallbook.sources.warehouse import Snapshot


def summarize_tables(mart: Snapshot) -> DataFrame:
    """Return each mart table's ``row_count``, plus ``total_amount`` for the fact table."""
    dimension_counts = count_table_rows(
        mart.read, (table.name for table in MART_TABLES if table != FACT_SALES)
    )
    fact_summary = mart.read(FACT_SALES).agg(
        F.lit(FACT_SALES.name).alias("table_name"),
        F.count("*").alias("row_count"),
        money_sum("total_amount").alias("total_amount"),
    )
    return dimension_counts.unionByName(fact_summary, allowMissingColumns=True)


def months(mart: Snapshot) -> DataFrame:
    """Return the day count, sales totals and sales key range for each calendar month."""
    by_day = mart.read(FACT_SALES).groupBy(DIM_TIME.key)
    daily_totals = by_day.agg(
        F.count("*").alias("sales"),
        F.sum("quantity_sold").alias("quantity"),
        money_sum("total_amount").alias("revenue"),
        F.min(FACT_SALES.key).alias("lowest"),
        F.max(FACT_SALES.key).alias("highest"),
    )
    return (
        mart.read(DIM_TIME)
        .join(daily_totals, DIM_TIME.key, "left")
        .groupBy("year", "month")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.zeroifnull(F.sum("sales")).alias("sales"),
            F.zeroifnull(F.sum("quantity")).alias("total_quantity"),
            F.zeroifnull(money_sum("revenue")).alias("total_revenue"),
            F.min("lowest").alias("lowest_sales_key"),
            F.max("highest").alias("highest_sales_key"),
        )
        .orderBy("year", "month")
    )


def customer_coverage(mart: Snapshot) -> DataFrame:
    """Count total sales, sales with a customer key and distinct customers per month.

    Requires customer tracking to be enabled.
    """
    return (
        mart.read(FACT_SALES)
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("sales"),
            F.count("customer_key").alias("sales_with_customer"),
            F.count_distinct("customer_key").alias("customers"),
        )
        .orderBy("sale_month")
    )


def preview(mart: Snapshot, num_rows: int) -> DataFrame:
    """Return the fact rows with the lowest transaction ids, joined to dimension attributes."""
    preview_df = mart.read(FACT_SALES).orderBy("transaction_id").limit(num_rows)
    for dimension, label_col in (
        (DIM_PRODUCT, "product_name"),
        (DIM_STORE, "store_name"),
        (DIM_TIME, "full_date"),
    ):
        labels = mart.read(dimension).select(dimension.key, label_col)
        preview_df = labels.join(F.broadcast(preview_df), dimension.key)
    return preview_df.select(
        "sales_key",
        "transaction_id",
        "product_name",
        "store_name",
        F.col("full_date").alias("sale_date"),
        "quantity_sold",
        "total_amount",
    ).orderBy("transaction_id")


def reconcile(
    mart: Snapshot, sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare operational sales with the mart by store and month, reporting missing revenue."""
    join_keys = ["store_id", "sale_month"]

    def prefix_metrics(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.select(*join_keys, "sales", "revenue").toDF(
            *join_keys, f"{prefix}_sales", f"{prefix}_revenue"
        )

    source_totals = prefix_metrics(
        store_month_totals(sales, products, stores), "source"
    )
    mart_totals = prefix_metrics(SalesStar.from_mart(mart).totals(*join_keys), "mart")
    missing_revenue = (F.col("source_revenue") - F.col("mart_revenue")).cast(
        MONEY_TOTAL
    )
    return (
        source_totals.join(mart_totals, join_keys, "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("mart_sales", "mart_revenue")}
        )
        .withColumn("missing_revenue", missing_revenue)
        .withColumn(
            "agrees",
            (F.col("source_sales") == F.col("mart_sales")) & (missing_revenue == 0),
        )
    )


def growth_since_rebuild(mart: Snapshot) -> DataFrame:
    """Return full-load and appended row counts, with total revenue, by store and category."""
    is_new = F.col("sales_key") > mart.note(FACT_SALES, RELOADED_THROUGH)
    group_cols = ["store_id", "category_id", "store_name", "category_name"]
    return (
        SalesStar.from_mart(mart)
        .with_column("is_new", is_new)
        .totals(*group_cols, "is_new")
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(F.col("is_new"), 0).otherwise(F.col("sales"))).alias(
                "old_sales"
            ),
            F.sum(F.when(F.col("is_new"), F.col("sales")).otherwise(0)).alias(
                "new_sales"
            ),
            money_sum("revenue").alias("total_revenue"),
        )
    )
