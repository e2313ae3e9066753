"""Approximate aggregations using mergeable sketches, whose size is independent of sales volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.views import listings
from stallbook.operators.joins import lookup

# 2**14 HyperLogLog registers give a standard error below 1% and near-exact counts for small groups.
REACH_PRECISION = 14
# The inverse of a quantile's maximum rank error, measured as a fraction of the rows.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of intermediate groups that partial top-k sketches are merged into before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_customers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count sales that have a customer ID and estimate the number of distinct customers.

    ``grouping_level`` is 0 per store and month, 1 per store and 2 overall. Sales are scanned once;
    the higher rollup levels are unions of the monthly sketches.
    """
    product_stores = listings(products).select("product_id", "store_id")
    monthly_sketches = (
        lookup(
            sales.dropna(subset="customer_id"),
            product_stores,
            "product_id",
            spread_by="id",
        )
        .groupBy("store_id", F.trunc("sale_date", "month").alias("sale_month"))
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("customer_id", REACH_PRECISION).alias("buyers"),
        )
    )
    rollup_df = monthly_sketches.rollup("store_id", "sale_month").agg(
        F.bit_count(F.grouping_id()).alias("grouping_level"),
        F.sum("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return rollup_df.select(
        "grouping_level", "store_id", "sale_month", "sales", "approx_customers"
    )


def estimate_price_quantiles(sales: DataFrame, group_col: str) -> DataFrame:
    """Return the sales count and approximate price ``QUANTILES``, grouped by ``group_col``."""
    quantiles = F.percentile_approx(
        "unit_price_at_sale", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sales.groupBy(group_col).agg(
        F.count("*").alias("sales"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def estimate_best_sellers(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all products with at least ``min_share`` of sales, and none with under half of that.

    A frequent-items sketch has a count error of at most 3.5 / size of the total row count. It is
    sized to keep this error well under a quarter of ``min_share``, and results are filtered at a
    threshold of three quarters of ``min_share``.
    """
    sketch_size = round(32 / min_share)
    max_results = round(2 / min_share)
    partial_sketches = sales.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.count("*").alias("sales"),
        F.expr(f"approx_top_k_accumulate(product_id, {sketch_size})").alias("sketch"),
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("sales").alias("all_sales"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    return (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})")),
            "all_sales",
        )
        .toDF("product_id", "approx_sales", "all_sales")
        .filter(F.col("approx_sales") >= 0.75 * min_share * F.col("all_sales"))
    )
