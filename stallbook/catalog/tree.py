"""The category hierarchy, derived from parent links; the stored levels are not trusted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.hierarchy import build_ancestor_paths, build_closure_table
from stallbook.operators.joins import lookup

PATH_SEPARATOR = " > "


def build_category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and path from the root; null if no root is reachable."""
    has_root = F.col("rooted")
    depth = F.when(has_root, F.size("ids"))
    return (
        build_ancestor_paths(categories)
        .join(categories.select("id", "level"), "id")
        .select(
            F.col("id").alias("category_id"),
            F.when(has_root, F.element_at("ids", -1)).alias("root_id"),
            depth.alias("depth"),
            F.when(has_root, F.array_join(F.reverse("names"), PATH_SEPARATOR)).alias(
                "path"
            ),
            F.coalesce(depth == F.col("level"), F.lit(False)).alias("level_ok"),
        )
    )


def delete_subtrees(
    categories: DataFrame, products: DataFrame, category_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the categories in the single-column DataFrame ``category_ids`` and their descendants.

    Each request is evaluated independently as ``unknown``, ``blocked`` if a product references any
    category in its subtree, or ``deleted``. Returns the outcomes and the remaining categories.
    """
    closure = build_closure_table(categories)
    product_counts = products.groupBy(F.col("category_id").alias("member_id")).count()
    subtree_usage = (
        closure.join(product_counts, "member_id", "left")
        .groupBy("top_id")
        .agg(
            F.count("*").alias("subtree_size"), F.sum("count").alias("products_in_use")
        )
    )
    outcome = (
        F.when(F.col("subtree_size").isNull(), "unknown")
        .when(F.col("products_in_use") > 0, "blocked")
        .otherwise("deleted")
    )
    requests = category_ids.toDF("top_id").dropna().distinct()
    outcomes = requests.join(subtree_usage, "top_id", "left").select(
        F.col("top_id").alias("category_id"),
        outcome.alias("outcome"),
        F.zeroifnull("subtree_size").alias("subtree_size"),
        F.zeroifnull("products_in_use").alias("products_in_use"),
    )
    deletable_roots = outcomes.filter(F.col("outcome") == "deleted").selectExpr(
        "category_id AS top_id"
    )
    to_delete = lookup(
        closure, deletable_roots, "top_id", spread_by="member_id", sized_like=categories
    )
    return outcomes, categories.join(
        to_delete.selectExpr("member_id AS id"), "id", "left_anti"
    )
