"""Product recommendations based on association rules mined from co-purchases.

Products co-occur if one customer bought them on the same day, a *visit*; basket ids are optional,
so the model does not rely on them. A product's score is the summed confidence of the rules leading
to it from the customer's purchases, plus a popularity term that backfills when rules are sparse.
Only rule consequents and the most popular products are scored, avoiding a full cross join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.baskets.frequent_pairs import (
    MAX_SMALL_BASKET_SIZE,
    Baskets,
    FrequentPairs,
    symmetrize_pairs,
)
from stallbook.catalog.views import is_active, listings
from stallbook.operators.joins import lookup, union_all
from stallbook.operators.keys import assign_keys
from stallbook.operators.windows import get_top_k_per_group
from stallbook.session import run_concurrently
from stallbook.sources.files import DENSE_CODEC
from stallbook.sources.scratch import pinned

# Support, confidence and significance thresholds that filter out chance co-occurrences.
MIN_SHARED_VISITS = 2
MIN_CONFIDENCE = 0.05
SIGNIFICANCE_Z_SCORE = 2
# Added to a product's visit count to down-weight rules with low support.
SHRINKAGE_VISITS = 5
# Larger visits are weaker evidence for any one product pair. A visit of this size has weight 0.5.
HALF_WEIGHT_SIZE = 16
POPULARITY_WEIGHT = 0.5

_RANKS_PER_BLOCK = 4096


def score_candidates(
    history: DataFrame,
    products: DataFrame,
    k: int,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Score every product that could be in a customer's top ``k`` by ``score`` or ``popularity``.

    Candidates are active, occur in ``history`` and are new to the customer. ``popularity`` ranks
    them from 1 by their number of buyers. ``small_basket`` affects performance only, not results.
    """
    history = history.dropna(subset="customer_id")
    (purchases, popularity), rules = run_concurrently(
        history.sparkSession,
        lambda: _get_purchases_and_popularity(history, products),
        lambda: pinned(_mine_association_rules(history, small_basket)),
    )
    ranked_targets = popularity.withColumnRenamed("product_id", "other_product_id")
    rule_edges = lookup(
        rules, ranked_targets, "other_product_id", spread_by="product_id"
    )
    # Self-edges have a null weight and flag products that the customer has already purchased.
    self_edges = ranked_targets.withColumn("product_id", F.col("other_product_id"))
    edges = pinned(rule_edges.unionByName(self_edges, allowMissingColumns=True))
    related = pinned(
        lookup(purchases, edges, "product_id", spread_by="customer_id")
        .withColumn(
            "first", F.col("popularity") - (F.col("popularity") - 1) % _RANKS_PER_BLOCK
        )
        .repartition("customer_id", "first")
        .groupBy("customer_id", "first", *ranked_targets.columns)
        .agg(
            F.sum("weight").alias("affinity"),
            F.count_if(F.isnull("weight")).alias("own"),
        )
        .withColumnRenamed("other_product_id", "product_id"),
        DENSE_CODEC,
    )
    score = F.zeroifnull("affinity") + POPULARITY_WEIGHT * F.col("buyer_share")
    return (
        related.filter(F.col("own") == 0)
        .unionByName(
            _get_popular_fallbacks(purchases, related, popularity, k),
            allowMissingColumns=True,
        )
        .select("customer_id", "product_id", score.alias("score"), "popularity")
    )


def top_k_by_score(candidates: DataFrame, k: int) -> DataFrame:
    """Return each customer's ``k`` highest-scoring candidates."""
    top_k = get_top_k_per_group(
        candidates, ["customer_id"], [F.desc("score"), "popularity"], k, "pick_rank"
    )
    return top_k.select("customer_id", "pick_rank", "product_id", "score")


def top_k_by_popularity(candidates: DataFrame, k: int) -> DataFrame:
    """Return each customer's ``k`` most popular candidates, as a baseline for the model."""
    return get_top_k_per_group(
        candidates, ["customer_id"], ["popularity"], k, "pick_rank"
    )


def count_hits(
    holdout_sales: DataFrame, **recommendations_by_method: DataFrame
) -> DataFrame:
    """Count, for each method, the customers who later bought a product recommended to them."""
    join_keys = ["customer_id", "product_id"]
    purchases = holdout_sales.select(join_keys).distinct()
    # Recommendations compress so well that an inner join would broadcast far too many rows.
    return union_all(
        recommendations.join(purchases, join_keys, "left_semi").agg(
            F.lit(method).alias("method"), F.count_distinct("customer_id").alias("hits")
        )
        for method, recommendations in recommendations_by_method.items()
    )


def _get_purchases_and_popularity(
    history: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return distinct purchases, and active products with ``buyer_share`` and ``popularity``."""
    purchases = pinned(history.select("customer_id", "product_id").distinct())
    customer_count = purchases.select("customer_id").distinct().count()
    active_products = listings(products).filter(is_active()).select("product_id")
    buyer_shares = (
        purchases.groupBy("product_id")
        .agg(
            (F.count("*") / customer_count).alias("buyer_share"),
            (-F.count("*")).alias("order"),
        )
        .join(active_products, "product_id")
    )
    return purchases, pinned(
        assign_keys(buyer_shares, "popularity", ["order", "product_id"]).drop("order")
    )


def _mine_association_rules(history: DataFrame, small_basket: int) -> DataFrame:
    """Mine rules and their confidence: the share of weighted visits above that expected by chance.

    Weights are decimals so that their sums are deterministic regardless of row order.
    """
    visit_id = F.xxhash64("customer_id", "sale_date")
    visits = Baskets(history.withColumn("basket_id", visit_id), small_basket)
    visit_weight = (1 / (1 + (F.col("size") / HALF_WEIGHT_SIZE) ** 2)).cast(
        "decimal(19,18)"
    )
    size = F.col("size").cast("double")
    weighted_pairs = (visit_weight * size * (size - 1)).cast("decimal(12,6)")
    total_pair_weight = visits.sizes.agg(F.sum(weighted_pairs)).first()[0]
    baseline_rate = (
        float(total_pair_weight) / visits.items.count() ** 2
        if total_pair_weight
        else 0.0
    )

    pair_counts = FrequentPairs(visits, MIN_SHARED_VISITS).weighted_counts(visit_weight)
    expected = F.col("baskets") * baseline_rate * F.col("other_baskets")
    excess = (
        F.col("shared_baskets") - expected - SIGNIFICANCE_Z_SCORE * F.sqrt(expected)
    )
    confidence = excess / (F.col("baskets") + SHRINKAGE_VISITS)
    return (
        symmetrize_pairs(pair_counts)
        .filter(confidence >= MIN_CONFIDENCE)
        .select(
            "product_id",
            "other_product_id",
            confidence.cast("decimal(8,7)").alias("weight"),
        )
    )


def _get_popular_fallbacks(
    purchases: DataFrame, related: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough popular products outside ``related`` to give each customer ``k`` new ones.

    Ranks are searched in blocks to avoid skew from customers who bought most of the catalog.
    The first block covers nearly all customers and is small enough to broadcast.
    """
    max_rank = F.col("count") + k
    rank = F.col("popularity")
    block_start = F.col("first")
    block_end = F.least(F.col("first") + _RANKS_PER_BLOCK - 1, max_rank)
    used_ranks = related.groupBy("customer_id", "first").agg(
        F.collect_list(rank).alias("taken")
    )
    available_ranks = F.array_except(
        F.sequence(block_start, block_end), F.coalesce("taken", F.array())
    )
    fallback_ranks = pinned(
        purchases.groupBy("customer_id")
        .count()
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
        )
        .join(used_ranks, ["customer_id", "first"], "left")
        .select(
            "customer_id", F.explode(F.slice(available_ranks, 1, k)).alias("popularity")
        )
    )
    in_first_block = rank <= _RANKS_PER_BLOCK
    first_block = fallback_ranks.filter(in_first_block).join(
        F.broadcast(popularity.filter(in_first_block)), "popularity"
    )
    other_blocks = lookup(
        pinned(fallback_ranks.filter(~in_first_block)),
        popularity,
        "popularity",
        spread_by="customer_id",
    )
    return first_block.unionByName(other_blocks)
