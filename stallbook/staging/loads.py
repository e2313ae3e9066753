"""Load the staging table and the tables derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.payloads import is_json
from stallbook.operators.keys import LAST_KEY, append_with_surrogate_keys, get_max_key
from stallbook.operators.merge import find_new_rows, append_new_rows, apply_defaults
from stallbook.operators.quarantine import REJECT_REASON, filter_accepted, quarantine
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned
from stallbook.sources.tables import STAGING
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot
from stallbook.staging import offers

CLEANED_IMPORTS = "cleaned_imports"
UNREADABLE_IMPORTS = "unreadable_imports"
IMPORTED_PRODUCTS = "imported_products"
INVALID_IMPORTS = "unfit_imports"
REJECTED_RECORDS = "refused_records"

# The record's id in the source system, if it was staged under a surrogate key.
SOURCE_ID = Field("source_id", "bigint")
# True for records from the landing directory, null for records from an export.
LANDED = Field("landed", "boolean")


def get_staging_queue(change: WarehouseTransaction, exports: Exports) -> DataFrame:
    """Append new export rows to the staging table and return it, or the export if no table exists.

    An exported row whose id collides with a landed record's id is staged under a new one.
    """
    if STAGING not in change:
        return exports.staging
    if STAGING not in exports.present():
        return change.read(STAGING)

    existing = change.read(STAGING)
    loaded_exports = existing
    if LANDED.name in existing.columns:
        original_id = F.coalesce(SOURCE_ID.name, "id").alias("id")
        loaded_exports = existing.filter(F.col(LANDED.name).isNull()).select(
            original_id
        )
    new_rows = pinned(find_new_rows(exports.staging, loaded_exports, "id"))
    if not new_rows.isEmpty():
        change.append(STAGING, find_new_rows(new_rows, existing, "id"))
        change.set_note(STAGING, LAST_KEY, get_max_key(change.read(STAGING), "id"))
        if LANDED.name in existing.columns:
            id_collisions = new_rows.join(existing, "id", "left_semi")
            rows_to_rekey = id_collisions.withColumnRenamed("id", SOURCE_ID.name)
            append_with_surrogate_keys(
                change, STAGING.with_fields(SOURCE_ID), rows_to_rekey, [SOURCE_ID.name]
            )
    return change.read(STAGING)


def stage_records(
    change: WarehouseTransaction, records: DataFrame, run_time: datetime
) -> None:
    """Append landed records as pending rows with new ids; reject unparsed or non-JSON records."""
    is_valid_json = is_json(F.col("raw_data")).eqNullSafe(True)
    reason = F.when(F.col("unparsed").isNotNull(), "unparsed_record").when(
        ~is_valid_json, "not_json"
    )
    # Source ids may be duplicated or null. Once materialized, _record is a stable unique row id.
    validated = pinned(
        records.withColumnRenamed("id", SOURCE_ID.name).withColumns(
            {REJECT_REASON: reason, "_record": F.monotonically_increasing_id()}
        )
    )
    rejected = validated.dropna(subset=REJECT_REASON).drop("_record")
    change.create(STAGING)
    change.add_column(STAGING, SOURCE_ID)
    change.add_column(STAGING, LANDED)
    accepted = filter_accepted(validated).withColumn(LANDED.name, F.lit(True))
    staging_rows = apply_defaults(accepted, STAGING, run_time)
    run_concurrently(
        change.spark,
        lambda: append_with_surrogate_keys(
            change,
            STAGING.with_fields(SOURCE_ID, LANDED),
            staging_rows,
            [SOURCE_ID.name, "_record"],
        ),
        lambda: change.append(Table.like(REJECTED_RECORDS, rejected), rejected),
    )


def get_landing_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return all landed records, with the staging id, status and import time of accepted ones."""
    record_cols = [SOURCE_ID.name, "source_system", "raw_data"]
    landed = snapshot.read(STAGING).filter(LANDED.name)
    staged = landed.select(
        *record_cols, F.lit(True).alias("accepted"), "id", "status", "imported_at"
    )
    rejected = snapshot.read(REJECTED_RECORDS).select(
        *record_cols, F.lit(False).alias("accepted")
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def get_import_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each landed record's import outcome and the resulting product row, if any."""
    product_cols = ["name", "price", "stock_quantity", "category_id"]
    products = snapshot.read(IMPORTED_PRODUCTS).select("import_id", *product_cols)
    outcome = F.coalesce(
        "error_message",
        F.when(F.col("import_id").isNull(), "unusable").otherwise("imported"),
    )
    staged = (
        snapshot.read(STAGING)
        .filter(LANDED.name)
        .join(products, F.col("id") == F.col("import_id"), "left")
        .select(SOURCE_ID.name, outcome.alias("outcome"), "processed_at", *product_cols)
    )
    rejected = snapshot.read(REJECTED_RECORDS).select(
        SOURCE_ID.name, F.col(REJECT_REASON).alias("outcome")
    )
    return staged.unionByName(rejected, allowMissingColumns=True)


def import_pending(
    change: WarehouseTransaction, categories: DataFrame, run_time: datetime
) -> None:
    """Import pending staged offers as products and mark them processed in one transaction."""
    queue = change.read(STAGING)
    if (
        IMPORTED_PRODUCTS not in change.tables
        or not queue.filter(offers.is_pending()).isEmpty()
    ):
        run_concurrently(
            change.spark,
            lambda: append_imported_products(change, queue, categories),
            lambda: process_queue(change, queue, run_time),
        )


def process_queue(
    change: WarehouseTransaction, staging: DataFrame, run_time: datetime
) -> DataFrame:
    """Mark pending rows as processed and overwrite the staging table, keeping any extra columns."""
    return change.replace(
        Table.like(STAGING.name, staging), offers.mark_processed(staging, run_time)
    )


def append_cleaned_imports(change: WarehouseTransaction, staging: DataFrame) -> None:
    """Append parseable pending offers to the cleaned imports and quarantine the rest."""
    cleaned = offers.clean_offers(offers.validate_pending_offers(staging))
    run_concurrently(
        change.spark,
        lambda: append_new_rows(change, CLEANED_IMPORTS, cleaned, "id"),
        lambda: quarantine_unreadable(change, staging),
    )


def quarantine_unreadable(change: WarehouseTransaction, staging: DataFrame) -> None:
    validated = offers.validate_pending_offers(staging)
    quarantine(
        change,
        UNREADABLE_IMPORTS,
        validated.select(*STAGING.columns, REJECT_REASON),
        "id",
    )


def append_imported_products(
    change: WarehouseTransaction, staging: DataFrame, categories: DataFrame
) -> None:
    """Append valid pending offers to the imported products and quarantine the rest."""
    validated = offers.validate_product_offers(staging)
    products = offers.to_product_rows(validated, categories)
    run_concurrently(
        change.spark,
        lambda: append_new_rows(change, IMPORTED_PRODUCTS, products, "import_id"),
        lambda: quarantine(
            change,
            INVALID_IMPORTS,
            validated.select(*STAGING.columns, REJECT_REASON),
            "id",
        ),
    )
