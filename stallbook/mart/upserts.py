"""Upsert change feeds into the dimension tables (SCD Type 1).

Each upsert quarantines invalid records and applies the latest valid record per natural key.
Attributes are overwritten without history, and surrogate keys never change, so fact references
stay valid. Each upsert returns the records it applied.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.mart.dimensions import build_category_dimension, build_product_dimension
from stallbook.mart.tables import (
    CATEGORY_TREE,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    natural_key,
)
from stallbook.operators.constraints import (
    first_violated_rule,
    require_valid,
    build_row_rules,
)
from stallbook.operators.merge import apply_defaults, get_last_per_key, upsert
from stallbook.operators.quarantine import REJECT_REASON, filter_accepted, quarantine
from stallbook.session import run_concurrently
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import (
    CATALOG_EDITS,
    CATEGORIES,
    CUSTOMERS,
    PRODUCT_FEED,
    STORES,
)
from stallbook.sources.warehouse import WarehouseTransaction

REJECTED_STORE_EDITS = "refused_store_edits"
REJECTED_CATEGORY_EDITS = "refused_category_edits"
REJECTED_PRODUCT_CHANGES = "refused_product_changes"
REJECTED_ACCOUNT_CHANGES = "refused_account_changes"

# Columns that are set on insert and never overwritten by later updates.
INSERT_ONLY_COLUMNS = {
    DIM_STORE: ["created_at"],
    DIM_CATEGORY: ["level"],
    DIM_PRODUCT: ["created_at"],
    DIM_CUSTOMER: ["registration_date", "etl_created_at"],
}


def upsert_stores(change: WarehouseTransaction, edits: DataFrame) -> DataFrame:
    """Upsert ``put_store`` edits, preserving the creation time of existing stores."""
    latest = get_latest_store_edits(change, edits)
    merge_into(change, DIM_STORE, latest.withColumnRenamed("name", "store_name"))
    return latest


def upsert_categories(
    change: WarehouseTransaction, edits: DataFrame, categories: DataFrame
) -> DataFrame:
    """Upsert ``put_category`` edits, preserving the level of existing categories.

    ``categories`` is the hierarchy the dimension was loaded from. Only the first merge uses it.
    """
    latest = get_latest_category_edits(change, edits)
    tree = edit_tree(change, latest.withColumnRenamed("category_id", "id"), categories)
    # Merge the whole tree so that a renamed category's name propagates to its children.
    merge_into(change, DIM_CATEGORY, build_category_dimension(tree))
    return latest


def edit_tree(
    change: WarehouseTransaction, edited: DataFrame, categories: DataFrame
) -> DataFrame:
    """Upsert ``edited`` into the category tree (initially ``categories``) and return the result."""
    tree = change.read(CATEGORY_TREE) if CATEGORY_TREE in change else categories
    edited = edited.select(CATEGORY_TREE.columns)
    return change.replace(
        CATEGORY_TREE, tree.join(edited, "id", "left_anti").unionByName(edited)
    )


def upsert_customers(
    change: WarehouseTransaction, feed: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert account changes, preserving existing customers' registration date and load time."""
    latest = get_latest_accounts(change, feed)
    merge_into(change, DIM_CUSTOMER, apply_defaults(latest, DIM_CUSTOMER, run_time))
    return latest


def upsert_products(
    change: WarehouseTransaction,
    feed: DataFrame,
    stores: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Upsert product changes, preserving the creation time of existing products.

    ``build_product_dimension`` looks up the names from ``stores`` and ``categories``.
    """
    latest = get_latest_product_states(change, feed)
    merge_into(change, DIM_PRODUCT, build_product_dimension(latest, stores, categories))
    return latest


def get_latest_store_edits(change: WarehouseTransaction, edits: DataFrame) -> DataFrame:
    store_edits = edits.filter(F.col("edit_kind") == "put_store")
    fields_to_validate = [STORES["name"], STORES["phone"]]
    return _get_latest_valid_messages(
        change,
        REJECTED_STORE_EDITS,
        store_edits,
        CATALOG_EDITS["store_id"],
        fields_to_validate,
    )


def get_latest_category_edits(
    change: WarehouseTransaction, edits: DataFrame
) -> DataFrame:
    category_edits = edits.filter(F.col("edit_kind") == "put_category")
    key = CATALOG_EDITS["category_id"]
    return _get_latest_valid_messages(
        change, REJECTED_CATEGORY_EDITS, category_edits, key, [CATEGORIES["name"]]
    )


def get_latest_accounts(change: WarehouseTransaction, feed: DataFrame) -> DataFrame:
    key, *fields_to_validate = CUSTOMERS.fields
    return _get_latest_valid_messages(
        change, REJECTED_ACCOUNT_CHANGES, feed, key, fields_to_validate
    )


def get_latest_product_states(
    change: WarehouseTransaction, feed: DataFrame
) -> DataFrame:
    """Return the latest valid record for each product and quarantine invalid records."""
    fields_to_validate = [
        PRODUCT_FEED["name"],
        PRODUCT_FEED["price"],
        PRODUCT_FEED["status"],
    ]
    latest = _get_latest_valid_messages(
        change,
        REJECTED_PRODUCT_CHANGES,
        feed,
        PRODUCT_FEED["product_id"],
        fields_to_validate,
    )
    return latest.withColumnRenamed("name", "product_name")


def merge_into(
    change: WarehouseTransaction, dimension: Table, batch: DataFrame
) -> None:
    """Upsert one row per natural key, preserving ``INSERT_ONLY_COLUMNS``, then validate."""
    update_columns = [
        name
        for name in dimension.columns[2:]
        if name not in INSERT_ONLY_COLUMNS[dimension]
    ]
    existing_df = change.read(dimension).select(dimension.columns)
    merged = upsert(
        existing_df, batch, natural_key(dimension), update_columns, dimension.key
    )
    require_valid(change.replace(dimension, merged), dimension)


def with_merge_result(
    dimension: Table, merged: DataFrame, applied: DataFrame, previous_max_key: int
) -> DataFrame:
    """Add a ``merge_result`` column marking each row as ``inserted``, ``updated`` or ``kept``."""
    join_key = natural_key(dimension)
    result = (
        F.when(F.col(dimension.key) > previous_max_key, "inserted")
        .when(F.col("delivery_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    joined_df = merged.join(applied.select(join_key, "delivery_id"), join_key, "left")
    return joined_df.select(*dimension.columns, result.alias("merge_result"))


def _get_latest_valid_messages(
    change: WarehouseTransaction,
    quarantine_table: str,
    messages: DataFrame,
    key: Field,
    fields_to_validate: Sequence[Field],
) -> DataFrame:
    rules = build_row_rules([replace(key, required=True), *fields_to_validate])
    flagged_df = messages.withColumn(REJECT_REASON, first_violated_rule(rules))
    latest, _ = run_concurrently(
        change.spark,
        lambda: pinned(
            get_last_per_key(filter_accepted(flagged_df), key.name, "delivery_id")
        ),
        lambda: quarantine(change, quarantine_table, flagged_df, "delivery_id"),
    )
    return latest
