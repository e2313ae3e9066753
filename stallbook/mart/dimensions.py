"""Build the dimension tables and run their initial load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    WEEKEND_DAYS,
    Period,
    day_name,
    day_of_week,
    month_name,
)
from stallbook.mart.tables import DIM_TIME, natural_key
from stallbook.operators.constraints import require_valid
from stallbook.operators.joins import lookup, join_lookups
from stallbook.operators.keys import append_with_surrogate_keys, assign_keys
from stallbook.operators.merge import find_new_rows
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction


def build_calendar_dimension(spark: SparkSession, period: Period) -> DataFrame:
    day = F.date_add(F.lit(period.first), F.col("id").cast("int"))
    return spark.range(period.days, numPartitions=1).select(
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        month_name(day).alias("month_name"),
        F.dayofmonth(day).alias("day"),
        day_of_week(day).alias("day_of_week"),
        day_name(day).alias("day_name"),
        day_of_week(day).isin(*WEEKEND_DAYS).alias("is_weekend"),
    )


def build_store_dimension(stores: DataFrame) -> DataFrame:
    return stores.withColumnsRenamed({"id": "store_id", "name": "store_name"})


def build_category_dimension(categories: DataFrame) -> DataFrame:
    parents = categories.select(
        F.col("id").alias("parent_id"), F.col("name").alias("parent_category_name")
    )
    with_parent = lookup(categories, parents, "parent_id", "left", spread_by="id")
    return with_parent.withColumnsRenamed(
        {"id": "category_id", "name": "category_name"}
    )


def build_product_dimension(
    listings: DataFrame, stores: DataFrame, categories: DataFrame
) -> DataFrame:
    """Enrich product listings with ``store_name`` and ``category_name``.

    Unmatched store or category ids are set to null, and the product row is retained.
    """
    name_lookups = {
        "category_id": categories.select("category_id", "category_name"),
        "store_id": stores.select("store_id", "store_name"),
    }
    return join_lookups(
        listings, name_lookups, "left", spread_by="product_id"
    ).withColumns(
        {
            "category_id": F.when(
                F.col("category_name").isNotNull(), F.col("category_id")
            ),
            "store_id": F.when(F.col("store_name").isNotNull(), F.col("store_id")),
        }
    )


def load_dimension(
    change: WarehouseTransaction, dimension: Table, df: DataFrame
) -> None:
    """Overwrite and validate a dimension, assigning surrogate keys from 1 in natural key order."""
    keyed_df = assign_keys(
        df.select(dimension.columns[1:]), dimension.key, [natural_key(dimension)]
    )
    require_valid(change.replace(dimension, keyed_df), dimension)


def extend_calendar(change: WarehouseTransaction, period: Period) -> None:
    """Append missing dates in ``period`` to the calendar dimension, preserving existing keys."""
    change.create(DIM_TIME)
    new_dates = find_new_rows(
        build_calendar_dimension(change.spark, period),
        change.read(DIM_TIME),
        "full_date",
    )
    append_with_surrogate_keys(change, DIM_TIME, new_dates, ["full_date"])
    require_valid(change.read(DIM_TIME), DIM_TIME)


def years_with_sales(sales: DataFrame) -> Period | None:
    """Return the period of full calendar years spanning all sales, or None if there are none."""
    first_year, last_year = sales.agg(
        F.year(F.min("sale_date")), F.year(F.max("sale_date"))
    ).first()
    return (
        None
        if first_year is None
        else Period(date(first_year, 1, 1), date(last_year, 12, 31))
    )
