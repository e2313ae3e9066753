"""Repeat purchase prediction using logistic regression on recency and frequency features.

The model is trained on features as of one horizon before the cutoff, so all labels are known by the
cutoff. This prevents leakage: sales on or after the cutoff never affect a score, even as labels.
Shorter histories are split at the median, and the probability is extrapolated to the full horizon.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import shift_month
from stallbook.operators.windows import OrderedGroups
from stallbook.session import run_concurrently
from stallbook.sources.scratch import pinned

FEATURES = ("days_silent", "days_known", "visits", "recent_visits", "recent_sales")
REGULARIZATION = 0.001
# Floating-point sums across partitions vary between runs; rounding keeps the weights reproducible.
WEIGHT_DECIMAL_PLACES = 4


def predict_repeat_purchases(
    sales: DataFrame, customers: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Score each registered customer with sales before ``cutoff``, the first day of a month.

    ``score`` is the probability of a purchase within the horizon, ``bought_again`` is the actual
    outcome, and ``recent_sales`` counts sales in the ``horizon_months`` before the cutoff.
    """
    past_sales = sales.filter(F.col("sale_date") < cutoff)
    score, features_df = run_concurrently(
        sales.sparkSession,
        lambda: _build_score_column(past_sales, customers, cutoff, horizon_months),
        lambda: pinned(
            _build_labeled_features(sales, customers, cutoff, horizon_months)
        ),
    )
    return features_df.select(
        "customer_id", "recent_sales", "bought_again", score.alias("score")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` and of the ``recent_sales`` baseline.

    AUC is the probability that a returning customer ranks above a non-returning one, with ties
    counted as half. It is null unless both classes are present.
    """
    label_counts = (
        predictions.unpivot(
            "bought_again", ["score", "recent_sales"], "predictor", "level"
        )
        .groupBy("predictor", "level")
        .agg(
            F.count_if("bought_again").cast("double").alias("returned"),
            F.count_if(~F.col("bought_again")).cast("double").alias("away"),
        )
    )
    by_level = OrderedGroups(label_counts, ["predictor"], [], "level")
    ranked = by_level.running_sum(F.col("away"), "away_so_far")
    u_statistic = F.sum(F.col("returned") * (F.col("away_so_far") - F.col("away") / 2))
    return ranked.groupBy("predictor").agg(
        F.try_divide(u_statistic, F.sum("returned") * F.sum("away")).alias(
            "area_under_roc"
        )
    )


def _build_labeled_features(
    sales: DataFrame, customers: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Compute ``FEATURES`` as of ``cutoff``, along with the label. A visit is a day with sales."""
    sale_date = F.col("sale_date")
    is_past = sale_date < cutoff
    is_recent = is_past & (sale_date >= shift_month(cutoff, -horizon_months))
    return (
        sales.filter(sale_date < shift_month(cutoff, horizon_months))
        .groupBy("customer_id", "sale_date")
        .count()
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(cutoff), F.max(F.when(is_past, sale_date))).alias(
                "days_silent"
            ),
            F.datediff(F.lit(cutoff), F.min(sale_date)).alias("days_known"),
            F.count_if(is_past).alias("visits"),
            F.count_if(is_recent).alias("recent_visits"),
            F.sum(F.when(is_recent, F.col("count")).otherwise(0)).alias("recent_sales"),
            F.bool_or(~is_past).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
        .join(customers.select("customer_id"), "customer_id")
    )


def _build_score_column(
    past_sales: DataFrame, customers: DataFrame, cutoff: date, horizon_months: int
) -> Column:
    """Train on ``past_sales`` and return the probability of a purchase within the horizon."""
    previous_cutoff = shift_month(cutoff, -horizon_months)
    day_offset = F.greatest(F.datediff("sale_date", F.lit(previous_cutoff)), F.lit(0))
    median_offset = (
        past_sales.dropna(subset="customer_id").agg(F.median(day_offset)).first()[0]
        or 0
    )
    train_cutoff = previous_cutoff + timedelta(int(median_offset))
    probability = _fit_score_expression(
        pinned(
            _build_labeled_features(past_sales, customers, train_cutoff, horizon_months)
        )
    )
    return 1 - (1 - probability) ** (
        (cutoff - previous_cutoff) / (cutoff - train_cutoff)
    )


def _fit_score_expression(labeled_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as an expression over ``FEATURES``.

    If either class is missing, fall back to odds that increase with ``recent_sales``.
    """
    total, positives = labeled_df.agg(F.count("*"), F.count_if("bought_again")).first()
    if positives in (0, total):
        odds = (F.col("recent_sales") + 1) * (positives + 1) / (total - positives + 1)
        return odds / (1 + odds)

    log_features = {name: F.log1p(name) for name in FEATURES}
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(
        labeled_df.withColumns(
            {**log_features, "label": F.col("bought_again").cast("double")}
        )
    )
    model = LogisticRegression(regParam=REGULARIZATION).fit(train_df)
    weights = model.coefficients.toArray().round(WEIGHT_DECIMAL_PLACES).tolist()
    log_odds = sum(
        (
            weight * feature
            for weight, feature in zip(weights, log_features.values(), strict=True)
        ),
        start=F.lit(round(model.intercept, WEIGHT_DECIMAL_PLACES)),
    )
    return 1 / (1 + F.exp(-log_odds))
