"""Write and refresh summary tables. A failed refresh leaves the previous summary in place."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.live import ADDED_SALES, LiveTables, record_sales
from stallbook.catalog.views import listings
from stallbook.operators.accumulate import upsert_increments
from stallbook.operators.constraints import (
    first_violated_rule,
    require_valid,
    build_row_rules,
)
from stallbook.operators.layout import repartition_for_write
from stallbook.operators.merge import (
    get_first_per_key,
    get_last_per_key,
    update_matched_rows,
)
from stallbook.operators.quarantine import filter_accepted, quarantine
from stallbook.sales.deliveries import validate_deliveries
from stallbook.sales.star import SalesStar
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import PRODUCT_FEED, PRODUCTS, SALES, STORES
from stallbook.sources.warehouse import WarehouseTransaction
from stallbook.summaries import definitions
from stallbook.summaries.tables import (
    MONTHLY_STORE_CATEGORY_SALES,
    MONTHLY_STORE_SALES,
    STORE_CATEGORY_INVENTORY,
)

REJECTED_SALES = "refused_sales"

# Metadata key for the high-water mark: the last version whose added sales are in the monthly summary.
AGGREGATED_THROUGH = "summed_through"
# Metadata key for the state of the base sales, products and stores the summary was computed from.
AGGREGATED_FROM = "summed_from"


def recompute_store_category_inventory(
    change: WarehouseTransaction, exports: Exports, products: DataFrame
) -> None:
    """Fully recompute the inventory summary from the exported products or an updated version."""
    other_tables = exports.stores, exports.categories, exports.inventory
    _overwrite_summary(
        change,
        STORE_CATEGORY_INVENTORY,
        definitions.store_category_inventory(products, *other_tables),
    )


def recompute_monthly_store_category_sales(
    change: WarehouseTransaction, star: SalesStar
) -> None:
    _overwrite_summary(
        change,
        MONTHLY_STORE_CATEGORY_SALES,
        definitions.monthly_store_category_sales(star),
    )


def add_sales(change: WarehouseTransaction, exports: Exports, feed: DataFrame) -> None:
    """Insert the first valid message for each new transaction, without refreshing summaries."""
    products = listings(LiveTables.of(change, exports).products)
    validated_df = pinned(validate_deliveries(feed, products.select("product_id")))
    deduplicated_df = get_first_per_key(
        filter_accepted(validated_df), "transaction_id", "delivery_id"
    )
    run_concurrently(
        change.spark,
        lambda: record_sales(change, exports, deduplicated_df),
        lambda: quarantine(change, REJECTED_SALES, validated_df, "delivery_id"),
    )


def recompute_monthly_store_sales(
    change: WarehouseTransaction, exports: Exports
) -> None:
    """Fully recompute the monthly summary from all live sales, including added sales."""
    live = LiveTables.of(change, exports)
    source_state = live.state(SALES, PRODUCTS, STORES)
    summary_df = definitions.monthly_store_sales(live.sales, live.products, live.stores)
    _overwrite_summary(
        change,
        MONTHLY_STORE_SALES,
        repartition_for_write(summary_df, MONTHLY_STORE_SALES.partition_by),
    )
    change.set_note(MONTHLY_STORE_SALES, AGGREGATED_FROM, source_state)
    change.set_note(MONTHLY_STORE_SALES, AGGREGATED_THROUGH, change.version + 1)


def catch_up_monthly_store_sales(
    change: WarehouseTransaction, exports: Exports
) -> None:
    """Refresh the monthly summary, incrementally if possible, to match a full recomputation.

    If sales were only appended, their totals are upserted into the matching months, however old,
    without reading earlier sales. A new export or a deletion triggers a full recomputation.
    """
    live = LiveTables.of(change, exports)
    if change.note(MONTHLY_STORE_SALES, AGGREGATED_FROM) != live.state(
        SALES, PRODUCTS, STORES
    ):
        recompute_monthly_store_sales(change, exports)
        return
    high_water_mark = change.note(MONTHLY_STORE_SALES, AGGREGATED_THROUGH)
    new_sales_df = change.read(ADDED_SALES).filter(F.col("added_in") > high_water_mark)
    increments_df = definitions.monthly_store_sales(
        new_sales_df, live.products, live.stores
    )
    measures = definitions.MONTHLY_STORE_MEASURES.values()
    require_valid(
        upsert_increments(change, MONTHLY_STORE_SALES, increments_df, measures),
        MONTHLY_STORE_SALES,
    )
    change.set_note(MONTHLY_STORE_SALES, AGGREGATED_THROUGH, change.version + 1)


def apply_price_and_status_updates(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Update each product's price and status from its latest message in which both are valid."""
    rules = build_row_rules(
        [PRODUCT_FEED["price"], replace(PRODUCT_FEED["status"], required=True)]
    )
    valid_df = feed.filter(
        F.col("product_id").isNotNull() & first_violated_rule(rules).isNull()
    ).select(F.col("product_id").alias("id"), "price", "status", "delivery_id")
    return update_matched_rows(
        products,
        get_last_per_key(valid_df, "id", "delivery_id"),
        "id",
        ["price", "status"],
    )


def _overwrite_summary(
    change: WarehouseTransaction, summary: Table, df: DataFrame
) -> None:
    """Overwrite a summary table, failing if its key is not unique."""
    require_valid(change.replace(summary, df), summary)
