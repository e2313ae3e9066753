"""Inventory reports.

A product can have any number of inventory records. The valuation reports sum them, whereas the
moving average and days of supply treat them as a time series of stock counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.views import category_names, is_active, listings, store_names
from stallbook.functions.dates import Period
from stallbook.functions.money import MONEY_TOTAL, money_sum
from stallbook.operators.joins import lookup, lookup_with_preaggregation
from stallbook.operators.windows import OrderedGroups, nulls_last
from stallbook.sources.scratch import pinned

# Labels for the subtotal and grand total rows of the rollup.
ALL_STORES = "All stores"
ALL_CATEGORIES = "All categories"

MOVING_AVERAGE_RECORDS = 3


def compute_stock_totals(
    products: DataFrame, inventory: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute ``total_products``, ``total_stock`` and ``total_value`` for stocked active products.

    Inventory is pre-aggregated per product before the join. This avoids skew from hot products
    and makes a plain count equal to the distinct product count.
    """
    return (
        _get_stocked_listings(products, inventory)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total_products"),
            F.sum("units").alias("total_stock"),
            money_sum(F.col("price") * F.col("units")).alias("total_value"),
        )
    )


def store_inventory_value(
    products: DataFrame, stores: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each store's count of stocked active products, total units and value at list price."""
    return (
        compute_stock_totals(products, inventory, "store_id")
        .join(store_names(stores), "store_id")
        .select(
            "store_id",
            "store_name",
            F.col("total_products").alias("total_active_products"),
            F.col("total_stock").alias("total_items_in_stock"),
            F.col("total_value").alias("total_inventory_value"),
        )
        .orderBy(F.desc("total_inventory_value"), "store_id")
    )


def inventory_rollup(
    products: DataFrame,
    stores: DataFrame,
    categories: DataFrame,
    inventory: DataFrame,
    all_stores_label: str = ALL_STORES,
    all_categories_label: str = ALL_CATEGORIES,
) -> DataFrame:
    """Roll up active stock by store and category name, with store subtotals and a grand total."""
    measure_cols = ["total_products", "total_stock", "total_value"]
    totals = compute_stock_totals(products, inventory, "store_id", "category_id")
    enriched = lookup_with_preaggregation(
        totals, store_names(stores), "store_id", measure_cols
    )
    enriched = lookup(
        enriched, category_names(categories), "category_id", spread_by="store_id"
    )
    # Spark's rollup returns no rows for empty input. A null-keyed row guarantees a grand total.
    placeholder_row = products.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias(measure_cols[0])
    )
    return (
        enriched.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("store_name", "category_name")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("total_products").alias("product_count"),
            F.sum("total_stock").alias("total_stock_quantity"),
            money_sum("total_value").alias("total_inventory_value"),
        )
        .filter((F.col("product_count") > 0) | (F.col("grouping_level") > 1))
        .orderBy(F.asc_nulls_last("store_name"), F.asc_nulls_last("category_name"))
        .select(
            F.bit_count("grouping_level").alias("grouping_level"),
            F.coalesce("store_name", F.lit(all_stores_label)).alias("store_name"),
            F.coalesce("category_name", F.lit(all_categories_label)).alias(
                "category_name"
            ),
            "product_count",
            "total_stock_quantity",
            "total_inventory_value",
        )
    )


def inventory_moving_average(
    inventory: DataFrame, window_size: int = MOVING_AVERAGE_RECORDS
) -> DataFrame:
    """Compute each product's trailing moving average of quantity over ``window_size`` records."""
    records = inventory.select(
        F.col("id").alias("inventory_id"), "product_id", "quantity", "last_updated"
    )
    history = OrderedGroups(
        records, ["product_id"], nulls_last("last_updated"), "inventory_id"
    )
    smoothed = history.moving_average(
        F.col("quantity"), window_size, f"moving_avg_{window_size}steps"
    )
    return history.in_order(smoothed)


def cumulative_inventory_value(
    products: DataFrame, stores: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return each inventory record's value and its store's running total in product id order.

    All records of a product share the same running total, so it is computed per product and
    then joined back to the records.
    """
    stocked = pinned(
        _get_stocked_listings(products, inventory).select(
            "store_id", "product_id", "product_name", "price", "units"
        )
    )
    running_totals = OrderedGroups(stocked, ["store_id"], [], "product_id").running_sum(
        F.col("price") * F.col("units"), "running_value"
    )
    enriched = lookup(
        running_totals,
        store_names(stores),
        "store_id",
        spread_by="product_id",
        keys_like=stocked,
    )
    records = inventory.select(
        F.col("id").alias("inventory_id"), "product_id", "quantity"
    )
    return (
        lookup(
            records,
            enriched,
            "product_id",
            spread_by="inventory_id",
            sized_like=products,
        )
        .select(
            "inventory_id",
            "store_id",
            "store_name",
            "product_id",
            "product_name",
            "quantity",
            (F.col("price") * F.col("quantity"))
            .cast(MONEY_TOTAL)
            .alias("inventory_value"),
            F.col("running_value")
            .cast(MONEY_TOTAL)
            .alias("cumulative_inventory_value"),
        )
        .orderBy("store_name", "product_id", "inventory_id")
    )


def compute_days_of_supply(
    products: DataFrame, inventory: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Compute how many days each active product's latest stock lasts at the period's sales rate.

    ``stock_gap`` is the latest inventory count minus the product's own ``stock_quantity``.
    """
    recency = F.struct(*nulls_last("last_updated"), "id")
    latest_counts = inventory.groupBy("product_id").agg(
        F.max_by("quantity", recency).alias("counted_stock")
    )
    units_sold = (
        sales.filter(period.covers("sale_date"))
        .groupBy("product_id")
        .agg(F.sum("quantity_sold").alias("units_sold"))
    )
    stock = F.col("counted_stock").cast("bigint")
    return (
        listings(products)
        .filter(is_active())
        .join(latest_counts, "product_id", "left")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "store_id",
            "counted_stock",
            (stock - F.col("stock_quantity")).alias("stock_gap"),
            F.zeroifnull("units_sold").alias("units_sold"),
            F.try_divide(stock * period.days, "units_sold").alias("days_of_cover"),
        )
    )


def _get_stocked_listings(products: DataFrame, inventory: DataFrame) -> DataFrame:
    units = inventory.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return listings(products).filter(is_active()).join(units, "product_id")
