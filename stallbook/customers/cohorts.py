"""Cohort analyses of cross-store customers, new customers and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.catalog.prices import is_above_category_mean, with_category_mean
from stallbook.catalog.views import listings, store_names
from stallbook.functions.dates import Period, month_start
from stallbook.functions.money import money_sum, sale_amount
from stallbook.mart.pending import read_current_products
from stallbook.mart.tables import DIM_CATEGORY, DIM_CUSTOMER
from stallbook.operators.joins import lookup
from stallbook.sales.operational import get_catalog_matched_sales
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Snapshot

MIN_PURCHASES = 2


def cross_store_customers(
    exports: Exports, period: Period, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Compare registered customers with repeat purchases across multiple stores to all others.

    A purchase is a basket, or a sale with no basket id. ``premium_share`` is the share of units
    whose product is listed above the mean active price of its category.
    """
    return (
        _aggregate_by_customer(
            _sales_with_premium(exports, period),
            "customer_id",
            "store_id",
            min_purchases,
        )
        .join(exports.customers, "customer_id", "left_semi")
        .groupBy(
            F.when(F.col("is_cross_store"), "cross_store")
            .otherwise("other")
            .alias("cohort")
        )
        .agg(
            F.count("*").alias("customers"),
            F.sum("purchases").alias("purchases"),
            money_sum("revenue").alias("revenue"),
            (F.sum("price_total").cast("double") / F.sum("sales")).alias(
                "avg_unit_price"
            ),
            _premium_share(F.lit(True)).alias("premium_share"),
        )
    )


def cross_store_demographics(
    mart: Snapshot, period: Period, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Break down ``cross_store_customers`` cohorts by city and age group, using only the mart."""
    products = read_current_products(mart).select(
        "product_key", "product_id", "category_id", "price", "status"
    )
    categories = mart.read(DIM_CATEGORY).selectExpr(
        "category_id AS id", "category_name AS name"
    )
    premium_flags = with_category_mean(products, categories).select(
        "product_key", is_above_category_mean().alias("is_premium")
    )
    facts = SalesStar.from_mart(mart).during(period).facts.dropna(subset="customer_key")
    sales = lookup(
        facts,
        premium_flags,
        "product_key",
        spread_by="transaction_id",
        sized_like=products,
    )
    sales = sales.withColumnRenamed("unit_price", "unit_price_at_sale")
    is_cross_store = F.col("is_cross_store")
    return (
        mart.read(DIM_CUSTOMER)
        .join(
            _aggregate_by_customer(sales, "customer_key", "store_key", min_purchases),
            "customer_key",
            "left",
        )
        .groupBy("city", "age_group")
        .agg(
            F.count("*").alias("accounts"),
            F.count(is_cross_store).alias("buyers"),
            F.count_if(is_cross_store).alias("cross_store_buyers"),
            F.zeroifnull(money_sum("revenue")).alias("revenue"),
            F.zeroifnull(money_sum(F.when(is_cross_store, F.col("revenue")))).alias(
                "cross_store_revenue"
            ),
            _premium_share(is_cross_store).alias("cross_store_premium_share"),
            _premium_share(~is_cross_store).alias("other_premium_share"),
        )
    )


def cross_store_buying_patterns(
    exports: Exports, period: Period, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Profile each customer in the ``cross_store`` cohort, including their top category by spend.

    Grouping sets subtotal each customer's sales by basket, store and category in a single pass.
    """
    grains = ("basket_id", "store_id", "category_id")
    is_basket_row, is_store_row, is_category_row = (
        F.col(grain).isNotNull() for grain in grains
    )
    purchases = F.when(is_basket_row, 1).when(
        ~is_store_row & ~is_category_row, F.col("sales")
    )
    category_sort_key = F.when(
        is_category_row, F.struct(-F.col("revenue"), "category_id")
    )
    patterns = (
        get_catalog_matched_sales(exports, period, "store_id", "category_id")
        .dropna(subset="customer_id")
        .groupingSets(
            [("customer_id", grain) for grain in grains], "customer_id", *grains
        )
        .agg(
            F.count("*").alias("sales"),
            F.sum(sale_amount()).alias("revenue"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum(purchases).alias("purchases"),
            F.count("store_id").alias("stores"),
            money_sum(F.when(is_category_row, F.col("revenue"))).alias("revenue"),
            F.max("last_sale_date").alias("last_sale_date"),
            F.min(category_sort_key)["category_id"].alias("top_category_id"),
        )
        .filter((F.col("purchases") >= min_purchases) & (F.col("stores") > 1))
    )
    accounts = exports.customers.select("customer_id", "city", "age_group")
    return accounts.join(patterns, "customer_id")


def new_customer_sales(exports: Exports, period: Period) -> DataFrame:
    """Aggregate monthly sales by buyer type: ``new``, ``existing`` or ``unknown``.

    Customers are new in the month they register. Guests, unmatched customers and those without a
    registration date are unknown. Sales are pre-aggregated by customer and month, which reduces
    all guest sales to one row per month.
    """
    monthly_sales = (
        get_catalog_matched_sales(exports, period)
        .groupBy("customer_id", month_start("sale_date").alias("sale_month"))
        .agg(F.count("*").alias("sales"), F.sum(sale_amount()).alias("revenue"))
    )
    registration_month = month_start("registration_date")
    buyer_type = (
        F.when(registration_month.isNull(), "unknown")
        .when(registration_month == F.col("sale_month"), "new")
        .otherwise("existing")
    )
    return (
        monthly_sales.join(exports.customers, "customer_id", "left")
        .groupBy("sale_month", buyer_type.alias("buyer_type"))
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("sales").alias("transactions"),
            money_sum("revenue").alias("revenue"),
        )
    )


def customer_retention(exports: Exports, period: Period) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month within the period."""
    active_months = (
        exports.sales.filter(period.covers("sale_date"))
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("sale_date")).alias("months"))
        .select(
            F.array_min("months").alias("first_month"),
            F.explode("months").alias("month"),
        )
    )
    month_offset = F.months_between("month", "first_month").cast("int")
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return (
        active_months.groupBy("first_month", month_offset.alias("months_on"))
        .agg(F.count("*").alias("customers"))
        .withColumn("retention", F.col("customers") / cohort_size)
        .orderBy("first_month", "months_on")
    )


def _aggregate_by_customer(
    sales: DataFrame, customer_col: str, store_col: str, min_purchases: int
) -> DataFrame:
    """Aggregate sales per customer and add ``is_cross_store``; needs an ``is_premium`` column."""
    line_items = sales.select(
        customer_col,
        "basket_id",
        F.lit(1).alias("sales"),
        F.col("quantity_sold").alias("units"),
        F.when(F.col("is_premium"), F.col("quantity_sold"))
        .otherwise(0)
        .alias("premium_units"),
        F.col("unit_price_at_sale").alias("price_total"),
        sale_amount().alias("revenue"),
        F.col(store_col).alias("lowest_store"),
        F.col(store_col).alias("highest_store"),
    )
    measure_cols = ("sales", "units", "premium_units", "price_total", "revenue")
    agg_exprs = [
        *(F.sum(name).alias(name) for name in measure_cols),
        F.min("lowest_store").alias("lowest_store"),
        F.max("highest_store").alias("highest_store"),
    ]
    purchases = F.sum(F.when(F.col("basket_id").isNull(), F.col("sales")).otherwise(1))
    is_repeat = F.col("purchases") >= min_purchases
    is_multi_store = F.col("lowest_store") < F.col("highest_store")
    return (
        line_items.groupBy(customer_col, "basket_id")
        .agg(*agg_exprs)
        .groupBy(customer_col)
        .agg(purchases.alias("purchases"), *agg_exprs)
        .withColumn("is_cross_store", is_repeat & is_multi_store)
    )


def _premium_share(condition: Column) -> Column:
    return F.try_divide(
        *(F.sum(F.when(condition, F.col(name))) for name in ("premium_units", "units"))
    )


def _sales_with_premium(exports: Exports, period: Period) -> DataFrame:
    """Return catalog-matched sales with a customer id, adding ``store_id`` and ``is_premium``."""
    products = exports.products.select(
        "id", "store_id", "category_id", "price", "status"
    )
    premium_flags = with_category_mean(listings(products), exports.categories).select(
        "product_id", "store_id", is_above_category_mean().alias("is_premium")
    )
    stores = store_names(exports.stores).select("store_id")
    matched_products = lookup(
        premium_flags, stores, "store_id", "left_semi", spread_by="product_id"
    )
    sales = exports.sales.filter(period.covers("sale_date")).dropna(
        subset="customer_id"
    )
    return lookup(
        sales, matched_products, "product_id", spread_by="id", sized_like=products
    )
