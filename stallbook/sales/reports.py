"""Sales reports on the data mart. Reports that group by name merge entities with the same name."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.catalog.views import category_names
from stallbook.functions.dates import day_of_week, month_name, weekday_name
from stallbook.functions.money import money_sum, percent_change, rounded_ratio
from stallbook.operators.hierarchy import build_closure_table
from stallbook.operators.joins import lookup
from stallbook.operators.trend import fit_linear_trend
from stallbook.operators.windows import OrderedGroups
from stallbook.sales.star import SalesStar
from stallbook.sources.scratch import pinned


def monthly_category_sales(star: SalesStar) -> DataFrame:
    """Return revenue and units sold per category name and month."""
    return (
        star.totals("category_name", "sale_month")
        .orderBy("sale_month", "category_name")
        .select(
            "category_name",
            F.year("sale_month").alias("year"),
            month_name("sale_month").alias("month_name"),
            F.col("revenue").alias("total_revenue"),
            F.col("units").alias("total_quantity"),
        )
    )


def top_products(star: SalesStar, k: int = 10) -> DataFrame:
    """Return the top ``k`` (product name, store name) pairs by units, breaking ties by name."""
    return (
        star.totals("product_name", "store_name")
        .select(
            "product_name",
            "store_name",
            F.col("units").alias("total_sold"),
            F.col("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_sold"), "product_name", "store_name")
        .limit(k)
    )


def month_summary(star: SalesStar) -> DataFrame:
    """Return the transaction count and revenue per month.

    Despite the column names, all customers are included; see ``customers.cohorts`` for new versus
    returning customers. Transaction ids are unique, so the fact row count is the transaction count.
    """
    return star.totals("sale_month").select(
        month_name("sale_month").alias("month_name"),
        F.col("sales").alias("new_user_transactions"),
        F.col("revenue").alias("revenue_from_new_users"),
    )


def daily_sales(star: SalesStar) -> DataFrame:
    """Return daily sales with a 7-day moving average of revenue.

    Missing dates between each year's first and last sale are filled with zeros.
    """
    daily_totals = pinned(star.totals("sale_date"))
    date_range = F.sequence(F.min("sale_date"), F.max("sale_date"))
    dates_by_year = daily_totals.groupBy(F.year("sale_date")).agg(
        date_range.alias("span")
    )
    window = (
        Window.partitionBy(F.year("sale_date")).orderBy("sale_date").rowsBetween(-6, 0)
    )
    weekly_mean = rounded_ratio(F.col("week_revenue"), F.col("week_days"), places=2)
    return (
        dates_by_year.select(F.explode("span").alias("sale_date"))
        .join(daily_totals, "sale_date", "left")
        .select(
            "sale_date",
            *(F.zeroifnull(name).alias(name) for name in ("sales", "revenue"))
        )
        .withColumns(
            {
                "week_revenue": F.sum("revenue").over(window),
                "week_days": F.count("*").over(window),
            }
        )
        .select(
            "sale_date", "sales", "revenue", weekly_mean.alias("weekly_mean_revenue")
        )
        .orderBy("sale_date")
    )


def category_revenue_share(star: SalesStar) -> DataFrame:
    """Return each category's revenue and percentage of total revenue, highest first."""
    totals = pinned(star.totals("category_id", "category_name"))
    total_revenue = totals.agg(F.sum("revenue")).scalar()
    share = rounded_ratio(F.col("revenue") * 100, F.col("overall"), places=2)
    return (
        totals.withColumn("overall", total_revenue)
        .select("category_id", "category_name", "revenue", share.alias("share_percent"))
        .orderBy(F.desc("revenue"), "category_id")
    )


def store_core_range(star: SalesStar, percent: int = 80) -> DataFrame:
    """Per store, count the products sold and the fewest needed to reach ``percent`` of revenue."""
    revenue_df = pinned(
        star.totals("store_id", "product_key").select(
            "store_id", "product_key", "revenue"
        )
    )
    by_revenue_desc = OrderedGroups(
        revenue_df, ["store_id"], [-F.col("revenue")], "product_key"
    )
    store_totals = revenue_df.groupBy("store_id").agg(
        F.sum("revenue").alias("store_revenue")
    )
    cumulative = by_revenue_desc.running_sum(F.col("revenue"), "so_far")
    is_core_product = (F.col("so_far") - F.col("revenue")) * 100 < F.col(
        "store_revenue"
    ) * percent
    return (
        lookup(
            cumulative,
            store_totals,
            "store_id",
            spread_by="product_key",
            keys_like=revenue_df,
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("sold_products"),
            F.count_if(is_core_product).alias("core_products"),
            money_sum("revenue").alias("revenue"),
        )
    )


def store_monthly_growth(star: SalesStar) -> DataFrame:
    """Return revenue growth per store name since the previous month with sales in the same year."""
    return (
        _aggregate_store_months(star)
        .withColumn("prev_month_revenue", F.lag("revenue").over(_store_year_window()))
        .select(
            "store_name",
            "year",
            F.month("sale_month").alias("month"),
            "revenue",
            "prev_month_revenue",
            percent_change(F.col("revenue"), F.col("prev_month_revenue")).alias(
                "growth_percent"
            ),
        )
        .orderBy("store_name", "year", "month")
    )


def store_cumulative_revenue(star: SalesStar) -> DataFrame:
    """Return monthly and year-to-date revenue per store name."""
    return (
        _aggregate_store_months(star)
        .withColumn("cumulative_revenue", F.sum("revenue").over(_store_year_window()))
        .orderBy("store_name", "sale_month")
        .select(
            "store_name",
            month_name("sale_month").alias("month_name"),
            F.col("revenue").alias("monthly_revenue"),
            "cumulative_revenue",
        )
    )


def category_average_price(star: SalesStar) -> DataFrame:
    """Return the unweighted average sale price per category name, rounded to a whole number.

    There are no discounts, so a sale's amount per unit equals its price and both columns match.
    """
    avg_price = rounded_ratio(F.col("price_total"), F.col("sales"))
    return (
        star.totals("category_name")
        .select(
            "category_name",
            avg_price.alias("avg_price"),
            avg_price.alias("avg_price_per_unit"),
        )
        .orderBy(F.desc("avg_price"), "category_name")
    )


def weekday_sales(star: SalesStar) -> DataFrame:
    """Return the sales count, revenue and average order value per day of week, Sunday first."""
    return (
        star.with_column("weekday", day_of_week("sale_date"))
        .totals("weekday")
        .orderBy("weekday")
        .select(
            weekday_name("weekday").alias("day_name"),
            F.col("sales").alias("number_of_sales"),
            F.col("revenue").alias("total_revenue"),
            rounded_ratio(F.col("revenue"), F.col("sales")).alias("avg_order_value"),
        )
    )


def price_versus_volume(star: SalesStar) -> DataFrame:
    """Return units and sales count per product name and current list price, highest price first."""
    return (
        star.totals("product_name", "price")
        .select(
            "product_name",
            F.col("price").alias("product_price"),
            F.col("units").alias("total_sold"),
            F.col("sales").alias("number_of_transactions"),
        )
        .orderBy(F.desc("product_price"), "product_name")
    )


def price_volume_correlation(star: SalesStar) -> DataFrame:
    """Return the Pearson correlation of list price and units over each category's sold products.

    The result is null if either has zero variance, which is checked on the exact values.
    """
    has_variance = (F.min("price") < F.max("price")) & (F.min("units") < F.max("units"))
    stddev_product = F.stddev_pop("price") * F.stddev_pop("units")
    correlation = F.try_divide(F.covar_pop("price", "units"), stddev_product)
    return (
        star.totals("category_id", "category_name", "product_key", "price")
        .groupBy("category_id", "category_name")
        .agg(
            F.count("*").alias("products"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )


def revenue_forecast(star: SalesStar, label: str = "next_month") -> DataFrame:
    """Forecast next month's revenue from a linear trend over the year's months with sales."""
    monthly_totals = star.totals("sale_month").withColumn("year", F.year("sale_month"))
    return fit_linear_trend(monthly_totals, ["year"], "sale_month", "revenue").select(
        F.lit(label).alias("prediction"),
        F.col("forecast").cast("double").alias("predicted_revenue"),
    )


def store_revenue_forecast(star: SalesStar) -> DataFrame:
    """Fit a linear trend to each store's months with sales and forecast next month's revenue."""
    trend = fit_linear_trend(
        star.totals("store_id", "sale_month"), ["store_id"], "sale_month", "revenue"
    )
    return trend.withColumnsRenamed(
        {"periods": "months", "forecast": "predicted_revenue"}
    )


def category_tree_sales(star: SalesStar, categories: DataFrame) -> DataFrame:
    """Return each category's direct revenue, plus revenue and units rolled up over its subtree.

    Sales are aggregated per category before the closure table join, so fact rows do not fan out.
    """
    category_totals = star.totals("category_id").withColumnRenamed(
        "category_id", "member_id"
    )
    own_revenue = F.when(F.col("member_id") == F.col("top_id"), F.col("revenue"))
    subtree_totals = (
        build_closure_table(categories)
        .join(category_totals, "member_id", "left")
        .groupBy(F.col("top_id").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_size"),
            F.zeroifnull(money_sum(own_revenue)).alias("own_revenue"),
            F.zeroifnull(money_sum("revenue")).alias("tree_revenue"),
            F.zeroifnull(F.sum("units")).alias("tree_quantity"),
        )
    )
    return category_names(categories).join(subtree_totals, "category_id")


def _aggregate_store_months(star: SalesStar) -> DataFrame:
    """Return monthly totals, range-partitioned by store name for both the window and final sort."""
    totals = star.totals("store_name", "sale_month").withColumn(
        "year", F.year("sale_month")
    )
    return totals.repartitionByRange("store_name")


def _store_year_window() -> WindowSpec:
    """Return a window per store name and year: at most twelve rows, regardless of sales volume."""
    return Window.partitionBy("store_name", "year").orderBy("sale_month")
