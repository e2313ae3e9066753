"""Streaming upserts into the product dimension, keeping the latest delivery of each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.mart.dimensions import build_product_dimension
from stallbook.mart.pending import (
    APPLIED_DELIVERY,
    FROM_FEED,
    PENDING_PRODUCTS,
    merge_pending,
)
from stallbook.mart.tables import DIM_PRODUCT
from stallbook.mart.upserts import get_latest_product_states
from stallbook.operators.constraints import require_valid
from stallbook.operators.joins import union_all
from stallbook.operators.keys import LAST_KEY, assign_keys, get_max_key
from stallbook.operators.merge import prune_to_batch_key_range
from stallbook.sources.scratch import pinned
from stallbook.sources.warehouse import WarehouseTransaction

# The dimension is rewritten once pending rows exceed this fraction of its row count.
MAX_PENDING_SHARE = 0.1


def merge_product_changes(
    txn: WarehouseTransaction, feed: DataFrame, stores: DataFrame, categories: DataFrame
) -> None:
    """Append a feed batch's new and updated products, enriched by ``build_product_dimension``.

    Read the result with ``read_current_products``. Amortized cost is proportional to batch size.
    """
    key_col = DIM_PRODUCT.key
    if PENDING_PRODUCTS not in txn:
        txn.add_column(DIM_PRODUCT, APPLIED_DELIVERY)
        txn.add_column(DIM_PRODUCT, FROM_FEED)
        txn.create(PENDING_PRODUCTS)
        txn.set_note(
            PENDING_PRODUCTS, LAST_KEY, get_max_key(txn.read(DIM_PRODUCT), key_col)
        )

    newer_states = _filter_newer_states(txn, get_latest_product_states(txn, feed))
    upserts = pinned(build_product_dimension(newer_states, stores, categories))
    last_key = txn.note(PENDING_PRODUCTS, LAST_KEY)
    is_new = F.col(key_col).isNull()
    inserts = assign_keys(
        upserts.filter(is_new).drop(key_col), key_col, ["product_id"], last_key + 1
    )
    appended = txn.append(
        PENDING_PRODUCTS, upserts.filter(~is_new).unionByName(inserts)
    )
    require_valid(appended, DIM_PRODUCT)
    txn.set_note(
        PENDING_PRODUCTS, LAST_KEY, max(last_key, get_max_key(appended, key_col))
    )

    if (
        txn.read(PENDING_PRODUCTS).count()
        > MAX_PENDING_SHARE * txn.read(DIM_PRODUCT).count()
    ):
        merge_pending(txn)


def _filter_newer_states(
    txn: WarehouseTransaction, latest_states: DataFrame
) -> DataFrame:
    """Keep records newer than each product's applied delivery; attach existing surrogate keys."""
    state = F.struct(
        APPLIED_DELIVERY.name, FROM_FEED.name, "created_at", DIM_PRODUCT.key
    )
    versions = union_all(
        prune_to_batch_key_range(txn.read(table), latest_states, "product_id")
        for table in (DIM_PRODUCT, PENDING_PRODUCTS)
    )
    stored_states = versions.groupBy("product_id").agg(F.max(state).alias("stored"))
    stored = F.col("stored")
    is_from_feed = stored.isNull() | stored[FROM_FEED.name].eqNullSafe(True)
    return (
        latest_states.join(stored_states, "product_id", "left")
        .filter(
            stored[APPLIED_DELIVERY.name].isNull()
            | (stored[APPLIED_DELIVERY.name] < F.col("delivery_id"))
        )
        .withColumns(
            {
                DIM_PRODUCT.key: stored[DIM_PRODUCT.key],
                APPLIED_DELIVERY.name: F.col("delivery_id"),
                FROM_FEED.name: is_from_feed,
                "created_at": F.when(is_from_feed, F.col("created_at")).otherwise(
                    stored["created_at"]
                ),
            }
        )
        .drop("stored")
    )
