"""Find the pairs of product names that are most often bought together.

Self-joining a basket's line items is quadratic in the basket size, and nearly all of that work
is wasted on a top-k query. If a name has n(a) lines in a basket, a pair's count is at most the sum
of n(a) * n(b) over all baskets. Two upper bounds on that sum can be computed in linear time:

* A name's ``ceiling`` is the sum of n(a) times the basket's maximum n. A pair's count cannot
  exceed the ceiling of either name.
* A name's ``weight`` is the sum of n(a) squared. A pair's count cannot exceed the geometric mean
  of its two names' weights, by the Cauchy-Schwarz inequality.

Names that these bounds rule out are pruned before counting, and the result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup
from stallbook.operators.pairs import join_tiles
from stallbook.operators.windows import OrderedGroups
from stallbook.sales.star import SalesStar
from stallbook.sources.scratch import pinned

INITIAL_CANDIDATE_COUNT = 128
# Large baskets are split into tiles of this many products by roughly this many anchor names.
TILE_SIDE = 64

_TILE_KEYS = ("basket_id", "run", "band")


def basket_pairs(
    star: SalesStar, k: int = 10, first_contenders: int = INITIAL_CANDIDATE_COUNT
) -> DataFrame:
    """Return the top ``k`` name pairs by line item co-occurrence, breaking ties by name.

    Two lines in a basket pair if their products differ; ``product_a`` names the lower product id.

    The ``first_contenders`` names with the highest ``ceiling`` are counted first, and their k-th
    pair sets the pruning threshold. If any other name's ceiling reaches it, a second pass counts
    all pairs that could rank higher, so the result never depends on ``first_contenders``.
    """
    products = star.products.select("product_key", "product_id", "product_name")
    lines = star.facts.select("basket_id", "product_key").dropna()
    items = pinned(lines.groupBy(*lines.columns).agg(F.count("*").alias("lines")))
    bounds = pinned(_compute_upper_bounds(items, products))

    top_bounds = bounds.orderBy(F.desc("ceiling"), "product_name").take(
        first_contenders + 1
    )
    is_seed = F.col("product_name").isin(
        [row.product_name for row in top_bounds[:first_contenders]]
    )
    seed_products = pinned(
        products.filter(is_seed).withColumn("is_anchor", F.lit(True))
    )
    top_pairs = _best_pairs(items, seed_products, k)
    if len(top_bounds) <= first_contenders:
        return top_pairs

    top_pairs = pinned(top_pairs).orderBy(*_ranking_order())
    kth_pair = top_pairs.offset(k - 1).first()
    threshold = kth_pair.co_occurrence if kth_pair else 0
    if top_bounds[-1].ceiling < threshold:
        return top_pairs

    wins_tiebreak = F.col("product_name") <= (kth_pair.product_a if kth_pair else "")
    is_anchor = (F.col("weight") > threshold) | (
        (F.col("weight") == threshold) & wins_tiebreak
    )
    candidate_bounds = bounds.filter(F.col("ceiling") >= threshold)
    candidate_names = candidate_bounds.select(
        "product_name", is_anchor.alias("is_anchor")
    )
    candidates = lookup(
        products, candidate_names, "product_name", spread_by="product_id"
    )
    return _best_pairs(items, pinned(candidates), k)


def _compute_upper_bounds(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each name's ``ceiling`` and ``weight`` over multi-product baskets.

    Names are shuffled as hashes. A hash collision is safe because it only raises the bounds.
    """
    hashed = products.withColumn("name_hash", F.xxhash64("product_name"))
    name_hashes = hashed.select("product_key", "name_hash")
    basket_ids = pinned(
        items.groupBy("basket_id").count().filter(F.col("count") > 1).drop("count")
    )
    eligible_items = lookup(items, basket_ids, "basket_id", spread_by="product_key")
    name_counts = pinned(
        lookup(
            eligible_items,
            name_hashes,
            "product_key",
            spread_by="basket_id",
            keys_like=items,
        )
        .groupBy("basket_id", "name_hash")
        .agg(F.sum("lines").alias("lines"))
    )
    # Most baskets have one line per name, so omit them from the lookup and default to 1.
    repeated_names = name_counts.filter(F.col("lines") > 1)
    max_lines = pinned(
        repeated_names.groupBy("basket_id").agg(F.max("lines").alias("most"))
    )
    lines = F.col("lines").cast("decimal(18,0)")
    return (
        lookup(name_counts, max_lines, "basket_id", "left", spread_by="name_hash")
        .fillna(1, ["most"])
        .groupBy("name_hash")
        .agg(
            F.sum(lines * F.col("most")).alias("ceiling"),
            F.sum(lines * lines).alias("weight"),
        )
        .join(hashed.select("name_hash", "product_name").distinct(), "name_hash")
    )


def _generate_candidate_pairs(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each candidate product to each ``anchor`` name in the same basket, by tile.

    A tile is a block of products in id order (``run``) and a hash bucket of anchors (``band``).
    ``anchor_lines`` counts the anchor's lines in the basket, and ``earlier`` those in prior blocks.
    """
    matched = pinned(lookup(items, candidates, "product_key", spread_by="basket_id"))
    if (
        not matched.groupBy("basket_id")
        .count()
        .filter(F.col("count") > TILE_SIDE)
        .isEmpty()
    ):
        return _generate_tiled_pairs(matched)
    anchors = (
        matched.filter("is_anchor")
        .groupBy("basket_id", F.col("product_name").alias("anchor"))
        .agg(F.sum("lines").alias("anchor_lines"))
    )
    single_tile_cols = dict.fromkeys(("run", "band", "earlier"), F.lit(0))
    return (
        matched.repartition("basket_id")
        .join(anchors, "basket_id")
        .withColumns(single_tile_cols)
    )


def _generate_tiled_pairs(items: DataFrame) -> DataFrame:
    items = items.withColumn("item", F.xxhash64("basket_id", "product_id"))
    ordered = OrderedGroups(items, ["basket_id"], [F.col("product_id")], "item")
    block_index = F.floor((F.col("place") - 1) / TILE_SIDE)
    blocks = pinned(
        ordered.row_number("place").withColumn("run", block_index).drop("item", "place")
    )

    anchor_window = Window.partitionBy("basket_id", "anchor").orderBy("own_run")
    anchor_counts = pinned(
        blocks.filter("is_anchor")
        .groupBy(
            "basket_id",
            F.col("product_name").alias("anchor"),
            F.col("run").alias("own_run"),
        )
        .agg(F.sum("lines").alias("own_lines"))
        .withColumns(
            {
                "through": F.sum("own_lines").over(anchor_window),
                "next_run": F.lead("own_run").over(anchor_window),
                "anchor_lines": F.sum("own_lines").over(
                    Window.partitionBy("basket_id", "anchor")
                ),
            }
        )
    )
    is_first = F.col("through") == F.col("own_lines")
    grid_sizes = pinned(
        blocks.filter(F.col("run") > 0)
        .unionByName(anchor_counts.filter(is_first), allowMissingColumns=True)
        .groupBy("basket_id")
        .agg(
            (F.max("run") + 1).alias("runs"),
            F.ceil(F.count("anchor") / TILE_SIDE).alias("bands"),
        )
        .filter(F.col("runs") * F.col("bands") > 1)
    )
    tile_count = grid_sizes.agg(F.sum(F.col("runs") * F.col("bands"))).first()[0]

    def add_grid_size(df: DataFrame, spread_by: str) -> DataFrame:
        joined = lookup(df, grid_sizes, "basket_id", "left", spread_by=spread_by)
        return joined.fillna(1, ["runs", "bands"])

    buckets = F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    # Replicate each anchor row across the blocks where the anchor is absent, up to its next row.
    covered_blocks = F.sequence(
        F.when(is_first, 0).otherwise(F.col("own_run")),
        F.coalesce("next_run", "runs") - 1,
    )
    overcount = F.when(F.col("run") <= F.col("own_run"), F.col("own_lines")).otherwise(
        0
    )
    products = add_grid_size(blocks, "product_id").select(
        *blocks.columns, buckets.alias("band")
    )
    anchors = (
        add_grid_size(anchor_counts, "anchor")
        .withColumn("run", F.explode(covered_blocks))
        .withColumn("band", F.pmod(F.hash("anchor"), "bands"))
        .select(
            *_TILE_KEYS,
            "anchor",
            "anchor_lines",
            (F.col("through") - overcount).alias("earlier")
        )
    )
    return join_tiles(products, anchors, _TILE_KEYS, tile_count * TILE_SIDE**2)


def _best_pairs(items: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidate name pairs in which at least one name has ``is_anchor`` set.

    Avoids a product self-join, since many products can share a name. Each product is joined once
    to each anchor name in its basket, and a running sum in id order gives the number of that
    name's lines before and after it. Each tile is aggregated in the task that generates it.
    """
    own_lines = F.when(
        F.col("product_name") == F.col("anchor"), F.col("lines")
    ).otherwise(0)
    tile_window = Window.partitionBy(*_TILE_KEYS, "anchor").orderBy("product_id")

    def make_pair(left_col: str, right_col: str, matching_lines: Column) -> Column:
        return F.struct(
            F.col(left_col).alias("product_a"),
            F.col(right_col).alias("product_b"),
            (F.col("lines") * matching_lines).alias("pairs"),
        )

    before = F.col("so_far") - own_lines
    # If both names are anchors, the pair is already counted on the row with the higher product id.
    after = F.when(~F.col("is_anchor"), F.col("anchor_lines") - F.col("so_far"))
    pairs = F.array(
        make_pair("anchor", "product_name", before),
        make_pair("product_name", "anchor", after),
    )
    return (
        _generate_candidate_pairs(items, candidates)
        .withColumn("so_far", F.col("earlier") + F.sum(own_lines).over(tile_window))
        .select(F.inline(pairs))
        .filter(F.col("pairs") > 0)
        .groupBy("product_a", "product_b")
        .agg(F.sum("pairs").alias("co_occurrence"))
        .orderBy(*_ranking_order())
        .limit(k)
    )


def _ranking_order() -> list[Column]:
    return [F.desc("co_occurrence"), F.asc("product_a"), F.asc("product_b")]
