"""Reports on product listings and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.views import category_names, is_active, listings, store_names
from stallbook.functions.money import money_sum, percent_change
from stallbook.operators.joins import lookup
from stallbook.operators.windows import OrderedGroups, nulls_last


def rank_store_products_by_price(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank each store's active products by descending price; ties share a rank."""
    prices = _select_listing_columns(products.filter(is_active()), "store_id", "price")
    by_price = OrderedGroups(prices, ["store_id"], [-F.col("price")], "product_id")
    ranked = _join_group_names(
        by_price.ranks("price_rank", "price_dense_rank"), store_names(stores), prices
    )
    return ranked.orderBy("store_name", "price_rank", "product_id")


def rank_products_by_creation_time(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Number each store's products, of any status, by creation time with nulls last."""
    creation_times = _select_listing_columns(products, "store_id", "created_at")
    by_created_at = OrderedGroups(
        creation_times, ["store_id"], nulls_last("created_at"), "product_id"
    )
    numbered = _join_group_names(
        by_created_at.row_number("entry_order"), store_names(stores), creation_times
    )
    return numbered.orderBy("store_name", "entry_order", "product_id")


def get_category_price_neighbors(
    products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each active product's lag and lead prices in its category, which may equal its own."""
    prices = _select_listing_columns(
        products.filter(is_active()), "category_id", "price"
    )
    by_price = OrderedGroups(prices, ["category_id"], [F.col("price")], "product_id")
    neighbors = by_price.neighbors(
        F.col("price"), "cheaper_than_current", "more_expensive_than_current"
    )
    return _join_group_names(neighbors, category_names(categories), prices)


def large_store_products(
    products: DataFrame, stores: DataFrame, threshold: int = 3
) -> DataFrame:
    """Return products of any status from stores with more than ``threshold`` active products."""
    active_counts = products.filter(is_active()).groupBy("store_id").count()
    large_stores = store_names(stores).join(
        active_counts.filter(F.col("count") > threshold), "store_id", "left_semi"
    )
    prices = _select_listing_columns(products, "store_id", "price")
    return _join_group_names(prices, large_stores, prices).orderBy(
        "store_name", F.desc("price"), "product_id"
    )


def above_category_average(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return products of any status priced above the mean active price of their category."""
    total = F.col("active_price_total")
    count = F.col("active_products")
    return (
        with_category_mean(listings(products), categories)
        .filter(is_above_category_mean())
        .select(
            "product_id",
            "product_name",
            "category_name",
            "price",
            (total.cast("double") / count).alias("avg_price"),
            percent_change(F.col("price") * count, total).alias("percentage_above_avg"),
        )
        .orderBy(F.desc_nulls_first("percentage_above_avg"), "product_id")
    )


def with_category_mean(all_listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category name and mean active price, dropping listings with no matching category.

    The mean is kept as a fraction, ``active_price_total`` over ``active_products``, so comparisons
    with it are exact. Both are null for a category without active products.
    """
    names = category_names(categories)
    totals = (
        all_listings.filter(is_active())
        .groupBy("category_id")
        .agg(
            money_sum("price").alias("active_price_total"),
            F.count("*").alias("active_products"),
        )
    )
    means = names.join(totals, "category_id", "left")
    return lookup(
        all_listings,
        means,
        "category_id",
        spread_by="product_id",
        sized_like=categories,
    )


def is_above_category_mean() -> Column:
    """Check whether the price exceeds the mean from ``with_category_mean``; null without a mean."""
    return F.col("price") * F.col("active_products") > F.col("active_price_total")


def _select_listing_columns(
    products: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    return listings(products).select(group_col, "product_id", "product_name", value_col)


def _join_group_names(
    df: DataFrame, group_names: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Inner join group names to ``df``, derived from ``source_df``; id and name come first."""
    group_col, name_col = group_names.columns
    joined = lookup(
        df, group_names, group_col, spread_by="product_id", keys_like=source_df
    )
    return joined.select(group_col, name_col, *df.drop(group_col).columns)
