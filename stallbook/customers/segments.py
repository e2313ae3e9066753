"""Customer segmentation by purchase behavior, using k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.views import listings
from stallbook.functions.dates import Period
from stallbook.operators.joins import lookup
from stallbook.operators.sizing import TaskSize
from stallbook.sources.scratch import pinned

FEATURES = ("recency_days", "sales", "stores", "avg_unit_price")
SEED = 7
MAX_ITERATIONS = 60
# K-means stops once no center moves by more than this many standard deviations.
TOLERANCE = 0.005
# Approximate memory cost of one (customer, store) pair and its aggregates, in shuffled rows.
PAIR_COST_IN_ROWS = 3


def build_customer_features(
    sales: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Compute ``FEATURES`` for each customer with sales of existing products in the period.

    There are nearly as many (customer, store) pairs as sales, and each task holds all of its
    pairs in memory. Large inputs are therefore repartitioned in proportion to their row count.
    """
    period_sales = sales.filter(period.covers("sale_date")).dropna(subset="customer_id")
    product_stores = listings(products).select("product_id", "store_id")
    store_sales = lookup(period_sales, product_stores, "product_id", spread_by="id")
    task_size = TaskSize.of(sales.sparkSession)
    cost_in_rows = PAIR_COST_IN_ROWS * period_sales.count()
    if cost_in_rows > task_size.most_rows:
        store_sales = store_sales.repartition(
            task_size.tasks_for(cost_in_rows), "customer_id", "store_id"
        )
    return store_sales.groupBy("customer_id").agg(
        F.datediff(F.lit(period.last), F.max("sale_date")).alias("recency_days"),
        F.count("*").alias("sales"),
        F.count_distinct("store_id").alias("stores"),
        (F.sum("unit_price_at_sale").cast("double") / F.count("*")).alias(
            "avg_unit_price"
        ),
    )


def with_segments(features_df: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` column to the output of ``build_customer_features``.

    Segments are numbered from 0 by increasing purchase frequency. Features are log-transformed and
    standardized so that neither prices nor a few very heavy buyers dominate the clustering.
    """
    features_df = pinned(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))

    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in FEATURES
    }
    train_df = features_df.withColumns(log_features)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            # The default solver fails when there are fewer distinct points than segments.
            KMeans(
                k=num_segments,
                solver="row",
                seed=SEED,
                maxIter=MAX_ITERATIONS,
                tol=TOLERANCE,
            ),
        ]
    ).fit(train_df)
    frequencies = [
        center[FEATURES.index("sales")] for center in model.stages[-1].clusterCenters()
    ]
    cluster_order = sorted(range(len(frequencies)), key=frequencies.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(train_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
