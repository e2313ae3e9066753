"""Insert products that arrive without an id, enforcing the products table constraints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.live import (
    INSERTED_LISTINGS,
    REMOVED_ROWS,
    LiveTables,
    ensure_stored,
)
from stallbook.catalog.views import category_names, listings, store_names
from stallbook.operators.constraints import (
    ViolationType,
    violates_any_rule,
    build_row_rules,
)
from stallbook.operators.joins import lookup, join_lookups, union_all
from stallbook.operators.keys import assign_keys, get_max_key
from stallbook.operators.merge import find_new_rows, apply_defaults
from stallbook.operators.quarantine import REJECT_REASON, filter_accepted, quarantine
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import PRODUCT_FEED, PRODUCTS
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot

REJECTED_LISTINGS = "refused_listings"


def validate_listings(
    messages: DataFrame, products: DataFrame, stores: DataFrame, categories: DataFrame
) -> DataFrame:
    """Tag deduplicated product messages with their first ``REJECT_REASON``, or null if valid.

    A SKU is assigned to the earliest otherwise valid message, unless a product already uses it.
    """
    lookups = {
        "category_id": category_names(categories),
        "store_id": store_names(stores),
    }
    enriched = join_lookups(messages, lookups, "left", spread_by="delivery_id")
    price_field = PRODUCT_FEED["price"]
    text_fields = [PRODUCT_FEED["name"], PRODUCT_FEED["sku"]]
    unknown_category = (
        F.col("category_id").isNotNull() & F.col("category_name").isNull()
    )
    reject_reason = (
        F.when(
            violates_any_rule(
                build_row_rules(PRODUCT_FEED.fields, ViolationType.MISSING)
            ),
            "missing",
        )
        .when(
            violates_any_rule(build_row_rules(text_fields, ViolationType.TOO_LARGE)),
            "too_large",
        )
        .when(F.col(price_field.name) >= price_field.magnitude_below, "too_large")
        .when(
            violates_any_rule(
                build_row_rules(PRODUCT_FEED.fields, ViolationType.TOO_LOW)
            ),
            "negative",
        )
        .when(
            violates_any_rule(
                build_row_rules(PRODUCT_FEED.fields, ViolationType.NOT_ALLOWED)
            ),
            "bad_status",
        )
        .when(F.col("store_name").isNull() | unknown_category, "orphan")
    )
    validated = enriched.select(*messages.columns, reject_reason.alias(REJECT_REASON))

    by_sku = filter_accepted(validated).dropna(subset="sku").groupBy("sku")
    sku_owners = find_new_rows(
        by_sku.agg(F.min("delivery_id").alias("owner")), products, "sku"
    )
    is_duplicate_sku = F.col("sku").isNotNull() & ~F.col("owner").eqNullSafe(
        F.col("delivery_id")
    )
    with_owner = lookup(
        validated,
        sku_owners,
        "sku",
        "left",
        spread_by="delivery_id",
        sized_like=messages,
    )
    return with_owner.select(
        *messages.columns,
        F.coalesce(REJECT_REASON, F.when(is_duplicate_sku, "duplicate_sku")).alias(
            REJECT_REASON
        )
    )


def insert_listings(
    txn: WarehouseTransaction, exports: Exports, messages: DataFrame, run_time: datetime
) -> None:
    """Append valid messages to the products table with new ids, and quarantine rejected ones."""
    live = LiveTables.of(txn, exports)
    ensure_stored(txn, exports, PRODUCTS)
    txn.create(INSERTED_LISTINGS)
    products = txn.read(PRODUCTS)
    already_inserted = txn.read(INSERTED_LISTINGS)

    new_messages = find_new_rows(messages.distinct(), already_inserted, "delivery_id")
    validated = pinned(
        validate_listings(new_messages, products, live.stores, live.categories)
    )
    max_id = get_max_key(_get_used_product_ids(live), "product_id")
    new_products = assign_keys(
        filter_accepted(validated).drop("product_id"), "id", ["delivery_id"], max_id + 1
    )
    run_concurrently(
        txn.spark,
        lambda: txn.append(PRODUCTS, apply_defaults(new_products, PRODUCTS, run_time)),
        lambda: txn.append(INSERTED_LISTINGS, listings(new_products)),
        lambda: quarantine(txn, REJECTED_LISTINGS, validated, "delivery_id"),
    )


def _get_used_product_ids(live: LiveTables) -> DataFrame:
    """Return all current and former product ids, plus those referenced by inventory or sales."""
    snapshot = live.snapshot
    id_sources = [listings(snapshot.read(PRODUCTS)), snapshot.read(INSERTED_LISTINGS)]
    id_sources += [live.inventory, live.sales]
    if REMOVED_ROWS in snapshot:
        removed = snapshot.read(REMOVED_ROWS).filter(
            F.col("table_name") == PRODUCTS.name
        )
        id_sources.append(removed.withColumnRenamed("row_id", "product_id"))
    return union_all(df.select("product_id") for df in id_sources)


def get_listing_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each message's outcome, with the stored product values if it was inserted."""
    inserted = snapshot.read(INSERTED_LISTINGS)
    inserted_outcomes = inserted.join(
        listings(snapshot.read(PRODUCTS)), "product_id"
    ).select(
        "delivery_id",
        F.lit("inserted").alias("outcome"),
        "product_id",
        "status",
        "stock_quantity",
        "updated_at",
    )
    rejected = find_new_rows(snapshot.read(REJECTED_LISTINGS), inserted, "delivery_id")
    return inserted_outcomes.unionByName(
        rejected.select("delivery_id", F.col(REJECT_REASON).alias("outcome")),
        allowMissingColumns=True,
    )
