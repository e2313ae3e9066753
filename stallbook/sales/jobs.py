"""Sales report jobs that read an export directory or, if a warehouse is given, its stored mart."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import MONTH, YEAR
from stallbook.functions.dates import Period
from stallbook.sales import estimates, operational, reports
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports


def monthly_category_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Aggregate revenue and units sold by category and month."""
    return reports.monthly_category_sales(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def top_products(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
    k: int = 10,
) -> DataFrame:
    """Return a month's top ``k`` products by units sold."""
    star = SalesStar.open(spark, source_dir, warehouse_dir, year)
    return reports.top_products(star.during(Period.months(year, month)), k)


def month_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
) -> DataFrame:
    """Return a month's transaction count and revenue."""
    star = SalesStar.open(spark, source_dir, warehouse_dir, year)
    return reports.month_summary(star.during(Period.months(year, month)))


def daily_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Return daily sales with a weekly average, including days with no sales."""
    return reports.daily_sales(SalesStar.open(spark, source_dir, warehouse_dir, year))


def category_revenue_share(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Compute each category's share of annual revenue."""
    return reports.category_revenue_share(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def store_core_range(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Count the top products that account for most of each store's revenue (Pareto analysis)."""
    return reports.store_core_range(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def store_monthly_growth(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Compute each store's percentage revenue change from its previous month with sales."""
    return reports.store_monthly_growth(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def store_cumulative_revenue(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Compute each store's cumulative revenue over the year."""
    return reports.store_cumulative_revenue(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def category_average_price(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Return categories sorted by average sale price."""
    return reports.category_average_price(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def weekday_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Aggregate sales count and value by day of the week."""
    return reports.weekday_sales(SalesStar.open(spark, source_dir, warehouse_dir, year))


def price_versus_volume(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Return each product's sales volume, sorted by list price descending."""
    return reports.price_versus_volume(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def price_volume_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Compute the correlation between product price and sales volume for each category."""
    return reports.price_volume_correlation(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Forecast revenue one month ahead from the year's trend."""
    return reports.revenue_forecast(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def store_revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Forecast each store's revenue one month ahead from its trend."""
    return reports.store_revenue_forecast(
        SalesStar.open(spark, source_dir, warehouse_dir, year)
    )


def category_tree_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Roll up sales for each category, including all of its descendants."""
    star = SalesStar.open(spark, source_dir, warehouse_dir, year)
    return reports.category_tree_sales(star, Exports(spark, source_dir).categories)


def monthly_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue by store name and month over all sales, including those not in the mart."""
    exports = Exports(spark, source_dir)
    return operational.monthly_store_revenue(
        exports.sales, exports.products, exports.stores
    )


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each store's distinct customer count, per month and overall."""
    exports = Exports(spark, source_dir)
    return estimates.estimate_distinct_customers(exports.sales, exports.products)


def approx_sale_price_quantiles(
    spark: SparkSession, source_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale price for each category."""
    sales = operational.get_catalog_matched_sales(
        Exports(spark, source_dir), Period.year(year), "category_id"
    )
    return estimates.estimate_price_quantiles(sales, "category_id")


def approx_best_sellers(
    spark: SparkSession, source_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate the most frequently sold products in one pass, without counting every product."""
    return estimates.estimate_best_sellers(Exports(spark, source_dir).sales, share)
