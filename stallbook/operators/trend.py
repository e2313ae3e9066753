"""Fit linear trends to short time series of monetary values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import money_sum, rounded_ratio


def fit_linear_trend(
    series_df: DataFrame,
    group_columns: Sequence[str],
    period_column: str,
    value_column: str,
) -> DataFrame:
    """Fit a least-squares line to each group's values, one per period, indexed from 1 to n.

    Returns ``periods`` (n), ``slope``, ``intercept`` and ``forecast``, the prediction at n + 1.
    The last three are rounded to whole numbers and are null for a single period. With the period
    index as x, all three are ratios built from two decimal sums, so unlike ``regr_slope`` they
    stay exact for totals beyond the 15-digit precision of a double.
    """
    period_index = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(period_column)
    )
    sums_df = (
        series_df.withColumn("x", period_index)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("n"),
            money_sum(value_column).alias("y"),
            money_sum(F.col("x") * F.col(value_column)).alias("xy"),
        )
    )
    n = F.col("n")
    sum_y = F.col("y")
    sum_xy = F.col("xy")
    return sums_df.select(
        *group_columns,
        n.cast("int").alias("periods"),
        rounded_ratio(12 * sum_xy - 6 * (n + 1) * sum_y, n * (n * n - 1)).alias(
            "slope"
        ),
        rounded_ratio(2 * (2 * n + 1) * sum_y - 6 * sum_xy, n * (n - 1)).alias(
            "intercept"
        ),
        rounded_ratio(6 * sum_xy - 2 * (n + 2) * sum_y, n * (n - 1)).alias("forecast"),
    )
