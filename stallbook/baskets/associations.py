"""Frequent itemset mining, and association rules derived from frequent pairs."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.baskets.frequent_pairs import Baskets, FrequentPairs, symmetrize_pairs
from stallbook.operators.joins import lookup, union_all
from stallbook.operators.windows import get_top_k_per_group
from stallbook.sources.scratch import pinned


def build_association_rules(baskets: Baskets, min_baskets: int, k: int) -> DataFrame:
    """Return each product's top ``k`` rules by shared baskets, requiring at least ``min_baskets``.

    Confidence is the fraction of a product's baskets that also contain the other product. Lift
    is the confidence divided by the other product's support.
    """
    rules = symmetrize_pairs(FrequentPairs(baskets, min_baskets).counts())
    order = [F.desc("shared_baskets"), "other_product_id"]
    confidence = F.col("shared_baskets") / F.col("baskets")
    return get_top_k_per_group(rules, ["product_id"], order, k, "rule_rank").select(
        "product_id",
        "rule_rank",
        "other_product_id",
        "shared_baskets",
        confidence.alias("confidence"),
        (confidence * baskets.count() / F.col("other_baskets")).alias("lift"),
    )


def mine_frequent_itemsets(
    baskets: Baskets, min_baskets: int, one_basket_in: int
) -> DataFrame:
    """Return itemsets of two or more products that meet both absolute and relative min support."""
    total_baskets = baskets.count()
    min_support = max(min_baskets, ceil(total_baskets / one_basket_in))
    return union_all(_mine_itemsets_by_size(baskets, min_support)).select(
        F.array_join(F.sort_array("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("products").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _mine_itemsets_by_size(baskets: Baskets, min_support: int) -> Iterator[DataFrame]:
    """Yield frequent ``(products, baskets)`` of size 2, then 3, and so on, using pattern growth.

    Each projected row holds a frequent prefix (``stem``) and its candidate extensions
    (``shoots``). Extensions are limited to products known to be frequent with the prefix, so rows
    stay small regardless of basket size. Baskets with the same projection are merged into one row.
    """
    pairs = FrequentPairs(baskets, min_support)
    counts = pinned(pairs.counts())
    yield counts.select(
        F.array("rare_id", "common_id").alias("products"),
        F.col("shared_baskets").alias("baskets"),
    )
    projected = (
        pairs.occurrences(counts)
        .groupBy("basket_id", "rare_id")
        .agg(F.sort_array(F.collect_list("common_id")).alias("shoots"))
        .select(F.array("rare_id").alias("stem"), "shoots", F.lit(1).alias("baskets"))
    )
    while True:
        extendable = projected.filter(F.size("shoots") > 1).groupBy("stem", "shoots")
        projected = pinned(extendable.agg(F.sum("baskets").alias("baskets")))
        if projected.isEmpty():
            return
        extended = projected.select(
            "*", F.posexplode("shoots").alias("place", "shoot")
        ).select(
            F.array_append("stem", F.col("shoot")).alias("stem"),
            F.slice("shoots", F.col("place") + 2, F.size("shoots")).alias("shoots"),
            "baskets",
        )
        frequent = pinned(
            extended.select("stem", F.explode("shoots").alias("shoot"), "baskets")
            .groupBy("stem", "shoot")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )
        yield frequent.select(
            F.array_append("stem", F.col("shoot")).alias("products"), "baskets"
        )
        extensions = frequent.groupBy("stem").agg(
            F.collect_list("shoot").alias("viable")
        )
        pruned = lookup(
            extended, extensions, "stem", spread_by="shoots", sized_like=frequent
        )
        projected = pruned.withColumn("shoots", F.array_intersect("shoots", "viable"))
