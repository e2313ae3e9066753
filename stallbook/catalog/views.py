"""Views of the catalog tables, with columns renamed to avoid collisions in joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import join_lookups


def is_active() -> Column:
    return F.col("status") == "active"


def listings(products: DataFrame) -> DataFrame:
    return products.withColumnsRenamed({"id": "product_id", "name": "product_name"})


def store_names(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name")
    )


def category_names(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )


def listings_with_store_and_category(
    products: DataFrame, stores: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return listings of any status whose store and category both exist."""
    lookups = {
        "category_id": category_names(categories).select("category_id"),
        "store_id": store_names(stores).select("store_id"),
    }
    return join_lookups(
        listings(products), lookups, "left_semi", spread_by="product_id"
    )
