"""Find all product pairs that co-occur in at least a given number of baskets.

Two lossless filters avoid enumerating every pair in every basket:

* A product below the minimum support cannot be part of a frequent pair.
* Each product defers its largest baskets, fewer than the minimum support, to a transaction id
  (TID) list in the ``shelf`` column. A pair is not enumerated in baskets that both products
  deferred. A frequent pair cannot have all its baskets deferred, so it is still generated, and
  intersecting the TID lists gives the baskets to add to its count. This is the prefix filter of
  set-similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).

The largest basket, even one with a third of all sales, is in the TID list of each of its
products, and so yields no pairs to enumerate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup
from stallbook.operators.pairs import anchored_pairs
from stallbook.operators.windows import get_top_k_per_group
from stallbook.sources.scratch import pinned

# Up to this size, enumerating a basket's pairs is cheaper than deferring it to TID lists.
MAX_SMALL_BASKET_SIZE = 32
MAX_TID_LIST_SIZE = 8


class Baskets:
    """Sales grouped into baskets of distinct products, materialized for reuse across passes.

    ``items`` holds the distinct ``(basket_id, product_id)`` rows. ``sizes`` holds the ``size`` of
    each multi-product basket, and ``large`` is the subset larger than ``small_basket``.
    """

    def __init__(self, sales: DataFrame, small_basket: int = MAX_SMALL_BASKET_SIZE):
        self.items = pinned(sales.select("basket_id", "product_id").dropna().distinct())
        sizes = self.items.groupBy("basket_id").agg(F.count("*").alias("size"))
        self.sizes = pinned(sizes.filter(F.col("size") > 1))
        self.large = pinned(self.sizes.filter(F.col("size") > small_basket))

    def count(self) -> int:
        extra_item_count = self.sizes.agg(
            F.zeroifnull(F.sum(F.col("size") - 1))
        ).first()[0]
        return self.items.count() - extra_item_count


class FrequentPairs:
    """Product pairs that co-occur in at least ``min_baskets`` baskets.

    Each pair is ordered as ``rare_id``, the product with lower support, then ``common_id``. This
    keeps the fan-out small even for a product that co-occurs with every other.
    """

    def __init__(self, baskets: Baskets, min_baskets: int):
        self._min_baskets = min_baskets
        self._items = baskets.items
        self._sizes = baskets.sizes
        self._products = pinned(_find_frequent_products(baskets, min_baskets))

    def counts(self) -> DataFrame:
        """Return each pair's ``shared_baskets``, ``rare_baskets`` and ``common_baskets`` counts."""
        occurrences = _generate_pair_occurrences(self._items, self._products)
        keys = [column for column in occurrences.columns if column != "basket_id"]
        support_count = F.count("*") + F.zeroifnull(F.array_size("shelved"))
        return (
            occurrences.groupBy(*keys)
            .agg(support_count.alias("shared_baskets"))
            .filter(F.col("shared_baskets") >= self._min_baskets)
        )

    def weighted_counts(self, weight: Column) -> DataFrame:
        """Like ``counts``, but ``shared_baskets`` sums each basket's ``weight``, in the same pass.

        ``weight`` is an expression over the basket's ``size`` column.
        """
        items = pinned(
            lookup(self._items, self._sizes, "basket_id", spread_by="product_id")
        )
        occurrences = _generate_pair_occurrences(items, self._products, "left.size")
        keys = ["rare_id", "common_id", "rare_baskets", "common_baskets"]
        enumerated = pinned(
            occurrences.groupBy(*keys, "shelved")
            .agg(F.count("*").alias("sightings"), F.sum(weight).alias("worth"))
            .filter(
                F.col("sightings") + F.zeroifnull(F.array_size("shelved"))
                >= self._min_baskets
            )
        )
        deferred = enumerated.select(
            *keys,
            F.xxhash64(*keys).alias("pair"),
            F.explode("shelved").alias("basket_id"),
        )
        deferred_sizes = lookup(deferred, self._sizes, "basket_id", spread_by="pair")
        combined = enumerated.select(*keys, "worth").union(
            deferred_sizes.select(*keys, weight)
        )
        return combined.groupBy(*keys).agg(F.sum("worth").alias("shared_baskets"))

    def occurrences(self, counts: DataFrame) -> DataFrame:
        """Return one ``(basket_id, rare_id, common_id)`` row per basket of each pair in ``counts``.

        Pairs are regenerated only for the products in ``counts``. Materialize ``counts`` first.
        """
        keys = ["rare_id", "common_id"]
        product_ids = counts.select(
            F.explode(F.array(*keys)).alias("product_id")
        ).distinct()
        products = pinned(self._products.join(product_ids, "product_id"))
        enumerated = _generate_pair_occurrences(self._items, products).select(
            "basket_id", *keys
        )
        frequent = lookup(
            enumerated, counts.select(keys), keys, "left_semi", spread_by="basket_id"
        )
        return frequent.unionByName(
            counts.select(F.explode("shelved").alias("basket_id"), *keys)
        )


def symmetrize_pairs(counts: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``(product_id, other_product_id, shared_baskets)``.

    The additional ``baskets`` and ``other_baskets`` columns hold each product's support count.
    """

    def make_directed_pair(source: str, target: str) -> Column:
        return F.struct(
            F.col(f"{source}_id").alias("product_id"),
            F.col(f"{target}_id").alias("other_product_id"),
            F.col(f"{source}_baskets").alias("baskets"),
            F.col(f"{target}_baskets").alias("other_baskets"),
        )

    directions = F.array(
        make_directed_pair("rare", "common"), make_directed_pair("common", "rare")
    )
    return counts.select(F.inline(directions), "shared_baskets")


def _find_frequent_products(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return products that meet minimum support, each with its TID list (``shelf``) or null."""
    deferred = get_top_k_per_group(
        lookup(baskets.items, baskets.large, "basket_id", spread_by="product_id"),
        ["product_id"],
        [F.desc("size"), "basket_id"],
        min(min_baskets - 1, MAX_TID_LIST_SIZE),
        "place",
    )
    tid_lists = deferred.groupBy("product_id").agg(
        F.sort_array(F.collect_list("basket_id")).alias("shelf")
    )
    return (
        baskets.items.groupBy("product_id")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(tid_lists, "product_id", "left")
    )


def _generate_pair_occurrences(
    items: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Enumerate pairs per basket, skipping baskets both products deferred (see ``shelved``)."""
    is_deferred = F.array_contains("shelf", F.col("basket_id")).eqNullSafe(True)
    frequent_items = lookup(items, products, "product_id", spread_by="basket_id")
    frequent_items = frequent_items.withColumn("is_open", ~is_deferred)
    left, right = (
        F.struct(f"{side}.baskets", f"{side}.product_id") for side in ("left", "right")
    )
    rare = F.least(left, right)
    common = F.greatest(left, right)
    return anchored_pairs(frequent_items, "basket_id", "product_id", "is_open").select(
        "basket_id",
        rare["product_id"].alias("rare_id"),
        common["product_id"].alias("common_id"),
        rare["baskets"].alias("rare_baskets"),
        common["baskets"].alias("common_baskets"),
        F.array_intersect("left.shelf", "right.shelf").alias("shelved"),
        *extra_cols,
    )
