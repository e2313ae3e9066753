"""Market basket analysis jobs, each run on a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.baskets import associations, top_pairs
from stallbook.baskets.frequent_pairs import Baskets
from stallbook.defaults import YEAR
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports


def basket_pairs(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    year: int = YEAR,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` product name pairs most often bought together in the given year."""
    return top_pairs.basket_pairs(
        SalesStar.open(spark, source_dir, warehouse_dir, year), k
    )


def also_bought_rules(
    spark: SparkSession, source_dir: str, *, min_baskets: int = 3, k: int = 5
) -> DataFrame:
    """Return the top ``k`` association rules for each product, for cross-selling."""
    return associations.build_association_rules(
        Baskets(Exports(spark, source_dir).sales), min_baskets, k
    )


def frequent_product_sets(
    spark: SparkSession,
    source_dir: str,
    *,
    min_baskets: int = 5,
    one_basket_in: int = 10_000,
) -> DataFrame:
    """Return frequent itemsets of two or more products, for bundling."""
    baskets = Baskets(Exports(spark, source_dir).sales)
    return associations.mine_frequent_itemsets(baskets, min_baskets, one_basket_in)
