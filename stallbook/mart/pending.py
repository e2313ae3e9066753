"""Product changes staged in a separate table to avoid rewriting the dimension for small batches."""

from pyspark.sql import DataFrame

from stallbook.mart.tables import DIM_PRODUCT
from stallbook.operators.constraints import require_valid
from stallbook.operators.merge import get_last_per_key
from stallbook.sources.schema import Field
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot

# ID of the last delivery applied to the row. Older deliveries arriving late must not overwrite it.
APPLIED_DELIVERY = Field("applied_delivery", "bigint")
# Whether the stream inserted the product. If so, its creation time comes from the latest delivery
# so that the result does not depend on arrival order.
FROM_FEED = Field("from_feed", "boolean")

LIVE_DIM_PRODUCT = DIM_PRODUCT.with_fields(APPLIED_DELIVERY, FROM_FEED)
PENDING_PRODUCTS = LIVE_DIM_PRODUCT.named("pending_dim_product")


def read_current_products(mart: Snapshot) -> DataFrame:
    """Return the product dimension with each product's latest pending change merged on read."""
    existing_df = mart.read(DIM_PRODUCT)
    if PENDING_PRODUCTS not in mart:
        return existing_df
    pending = mart.read(PENDING_PRODUCTS)
    unchanged = existing_df.join(
        pending.select("product_id"), "product_id", "left_anti"
    )
    latest = get_last_per_key(pending, "product_id", APPLIED_DELIVERY.name)
    return unchanged.unionByName(latest).select(existing_df.columns)


def merge_pending(txn: WarehouseTransaction) -> None:
    """Merge any pending changes into the product dimension and drop the staging table."""
    if PENDING_PRODUCTS in txn:
        require_valid(
            txn.replace(LIVE_DIM_PRODUCT, read_current_products(txn)), DIM_PRODUCT
        )
        txn.drop(PENDING_PRODUCTS)
