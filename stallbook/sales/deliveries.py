"""Validation of sales feed messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import MONEY_LIMIT, sale_amount
from stallbook.operators.constraints import (
    ViolationType,
    Rule,
    first_violated_rule,
    build_row_rules,
)
from stallbook.operators.joins import lookup
from stallbook.operators.quarantine import REJECT_REASON
from stallbook.sources.tables import SALES_FEED


def validate_deliveries(
    feed: DataFrame, products: DataFrame, years: Collection[int] | None = None
) -> DataFrame:
    """Deduplicate messages, join their product columns and set ``REJECT_REASON`` on invalid ones.

    A message must describe a valid sale, reference a ``product_id`` in ``products`` and, if
    ``years`` is given, have a sale date in one of those years.
    """
    rules = [
        *build_row_rules(SALES_FEED.fields),
        Rule(ViolationType.TOO_LARGE, "amount", sale_amount() >= MONEY_LIMIT),
        Rule(ViolationType.UNKNOWN, "product_id", F.col("_known").isNull()),
    ]
    if years is not None:
        rules.append(
            Rule(ViolationType.UNKNOWN, "sale_date", ~F.year("sale_date").isin(*years))
        )
    product_lookup = products.withColumn("_known", F.lit(True))
    joined_df = lookup(
        feed.distinct(), product_lookup, "product_id", "left", spread_by="delivery_id"
    )
    return joined_df.withColumn(REJECT_REASON, first_violated_rule(rules)).drop(
        "_known"
    )
