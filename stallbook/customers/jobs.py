"""Customer analytics jobs that run on an export directory. ``month`` is the last month of data."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog.live import open_live_tables
from stallbook.customers import cohorts, recommendations, repeat_purchase, segments
from stallbook.defaults import MONTH, UPDATE_TIME, YEAR
from stallbook.functions.dates import Period
from stallbook.mart.loads import ensure_customer_mart
from stallbook.mart.upserts import upsert_customers
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.warehouse import WarehouseTransaction

REPEAT_PURCHASE_QUALITY = "repeat_purchase_quality"
RECOMMENDATIONS = "recommendations"
RECOMMENDATION_QUALITY = "recommendation_quality"

_log = logging.getLogger(__name__)


def cross_store_customers(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = YEAR,
    month: int = MONTH,
    months: int = 3,
    min_purchases: int = cohorts.MIN_PURCHASES,
) -> DataFrame:
    """Report whether recent cross-store repeat customers buy higher-priced products."""
    period = Period.months(year, month, months)
    return cohorts.cross_store_customers(
        Exports(spark, source_dir), period, min_purchases
    )


def customer_mart_demographics(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
    months: int = 3,
    run_time: datetime = UPDATE_TIME,
) -> DataFrame:
    """Upsert customer changes into the mart and report cross-store buyer demographics."""
    tables, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    ensure_customer_mart(warehouse, tables, year)
    with warehouse.change() as txn:
        upsert_customers(txn, tables.customer_feed, run_time)
    period = Period.months(year, month, months)
    return cohorts.cross_store_demographics(warehouse.snapshot(), period)


def cross_store_buying_patterns(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = YEAR,
    month: int = MONTH,
    months: int = 3,
    min_purchases: int = cohorts.MIN_PURCHASES,
) -> DataFrame:
    """Profile each customer with recent repeat purchases across stores."""
    period = Period.months(year, month, months)
    return cohorts.cross_store_buying_patterns(
        Exports(spark, source_dir), period, min_purchases
    )


def new_customer_sales(
    spark: SparkSession, source_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report how much of each month's sales came from newly registered customers."""
    return cohorts.new_customer_sales(Exports(spark, source_dir), Period.year(year))


def customer_retention(
    spark: SparkSession, source_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Report monthly retention for cohorts defined by first purchase month within the year."""
    return cohorts.customer_retention(Exports(spark, source_dir), Period.year(year))


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = YEAR,
    month: int = MONTH,
    count: int = 5,
) -> DataFrame:
    """Segment the year's customers by purchase timing, frequency, stores and price level."""
    exports = Exports(spark, source_dir)
    features = segments.build_customer_features(
        exports.sales, exports.products, Period.months(year, month, month)
    )
    return segments.with_segments(features, count)


def repeat_purchase_prediction(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
    months: int = 2,
) -> DataFrame:
    """Predict repeat purchases in the last ``months``, which are held out, and report accuracy."""
    tables, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    cutoff = Period.months(year, month, months).first
    predictions = repeat_purchase.predict_repeat_purchases(
        tables.sales, tables.customers, cutoff, months
    )
    with warehouse.change() as txn:
        _report_metrics(
            txn,
            REPEAT_PURCHASE_QUALITY,
            repeat_purchase.evaluate_predictions(predictions),
        )
    return predictions


def customer_recommendations(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    month: int = MONTH,
    k: int = 10,
) -> DataFrame:
    """Store each customer's recommendations for the holdout ``month`` and report hit counts."""
    tables, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    holdout = Period.months(year, month)
    history = tables.sales.filter(F.col("sale_date") < holdout.first)
    candidates = recommendations.score_candidates(history, tables.products, k)
    top_k = recommendations.top_k_by_score(candidates, k)
    with warehouse.change() as txn:
        stored = txn.replace(Table.like(RECOMMENDATIONS, top_k), top_k)
        hits = recommendations.count_hits(
            tables.sales.filter(holdout.covers("sale_date")),
            model=stored,
            popularity=recommendations.top_k_by_popularity(candidates, k),
        )
        _report_metrics(txn, RECOMMENDATION_QUALITY, hits)
    return stored


def _report_metrics(txn: WarehouseTransaction, name: str, metrics: DataFrame) -> None:
    """Store and log the model and baseline metrics, given as two (label, value) rows."""
    stored = txn.replace(Table.like(name, metrics), metrics)
    _log.info("%s: %s", name, dict(stored.take(2)))
