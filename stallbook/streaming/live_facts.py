"""Streaming sales fact table, deduplicated to the earliest delivery of each transaction.

Deliveries can arrive out of order. Rewriting the stored fact's files would cost far more than
processing the batch, so both tables are append-only: the earlier delivery is appended with the
same sales key, and the one it supersedes gets a tombstone so that readers filter it out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start
from stallbook.functions.money import sale_amount
from stallbook.mart.tables import FACT_SALES
from stallbook.operators.keys import append_with_surrogate_keys
from stallbook.operators.layout import repartition_for_write
from stallbook.operators.merge import get_first_per_key, prune_to_batch_key_range
from stallbook.operators.quarantine import filter_accepted, quarantine
from stallbook.sales.deliveries import validate_deliveries
from stallbook.session import run_concurrently
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import DELIVERY_ID
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot

LIVE_FACTS = Table(
    "live_fact_sales",
    (
        FACT_SALES["sales_key"],
        FACT_SALES["transaction_id"],
        Field("product_id", "bigint"),
        Field("store_id", "bigint"),
        Field("category_id", "bigint"),
        FACT_SALES["sale_date"],
        FACT_SALES["quantity_sold"],
        FACT_SALES["unit_price"],
        FACT_SALES["total_amount"],
        DELIVERY_ID,
        FACT_SALES["sale_month"],
    ),
    partition_by="sale_month",
)
SUPERSEDED_DELIVERIES = Table("displaced_deliveries", (DELIVERY_ID,))
REJECTED_LIVE_DELIVERIES = "refused_live_deliveries"


def read_current_facts(snapshot: Snapshot) -> DataFrame:
    """Return one fact row per transaction, excluding superseded deliveries."""
    return snapshot.read(LIVE_FACTS).join(
        snapshot.read(SUPERSEDED_DELIVERIES), "delivery_id", "left_anti"
    )


def load_deliveries(
    txn: WarehouseTransaction, feed: DataFrame, products: DataFrame, year: int
) -> None:
    """Load a sales feed batch. ``products`` maps each ``product_id`` to its store and category."""
    txn.create(LIVE_FACTS)
    txn.create(SUPERSEDED_DELIVERIES)
    validated = pinned(validate_deliveries(feed, products, [year]))
    run_concurrently(
        txn.spark,
        lambda: _append_earliest_deliveries(txn, filter_accepted(validated)),
        lambda: quarantine(txn, REJECTED_LIVE_DELIVERIES, validated, "delivery_id"),
    )


def _append_earliest_deliveries(
    txn: WarehouseTransaction, deliveries: DataFrame
) -> None:
    existing = prune_to_batch_key_range(
        read_current_facts(txn), deliveries, "transaction_id"
    ).select(
        "transaction_id", "sales_key", F.col("delivery_id").alias("stored_delivery")
    )
    incoming = pinned(
        get_first_per_key(deliveries, "transaction_id", "delivery_id")
        .join(existing, "transaction_id", "left")
        .withColumns(
            {"total_amount": sale_amount(), "sale_month": month_start("sale_date")}
        )
        .withColumnRenamed("unit_price_at_sale", "unit_price")
    )
    inserts = incoming.filter(F.col("sales_key").isNull()).drop("sales_key")
    append_with_surrogate_keys(
        txn, LIVE_FACTS, inserts, ["sale_month", "transaction_id"]
    )

    replacements = incoming.filter(F.col("delivery_id") < F.col("stored_delivery"))
    if not replacements.isEmpty():
        txn.append(
            LIVE_FACTS, repartition_for_write(replacements, LIVE_FACTS.partition_by)
        )
        txn.append(
            SUPERSEDED_DELIVERIES,
            replacements.select(F.col("stored_delivery").alias("delivery_id")),
        )
