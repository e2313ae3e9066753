"""Staging jobs that read from an export directory or, for ingestion, the landing directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.catalog.live import open_live_tables
from stallbook.defaults import RUN_TIME
from stallbook.sources.exports import Exports
from stallbook.sources.landing import read_landing_stream
from stallbook.sources.warehouse import Warehouse
from stallbook.staging import loads, offers
from stallbook.streaming.runner import FILES_PER_BATCH, run_stream


def staging_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    csv_line_end: str | None = None,
) -> DataFrame:
    """Ingest new CSV and JSON landing files into staging and return each record's outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = read_landing_stream(spark, landing_dir, FILES_PER_BATCH, csv_line_end)
    run_stream(
        records, warehouse, "landing", partial(loads.stage_records, run_time=run_time)
    )
    return loads.get_landing_outcomes(warehouse.snapshot())


def supplier_import_run(
    spark: SparkSession,
    landing_dir: str,
    *,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage new landing files, import them as products and return each record's outcome.

    Categories are read from ``source_dir``. Staging is committed first and everything else in a
    single transaction, so an interrupted run is safe to retry.
    """
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    staging_file_ingest(
        spark, landing_dir, warehouse_dir=warehouse.folder, run_time=run_time
    )
    with warehouse.change() as txn:
        loads.import_pending(txn, exports.categories, run_time)
    return loads.get_import_outcomes(warehouse.snapshot())


def pending_imports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the name and price of the pending offers in staging."""
    return offers.parse_pending_imports(Exports(spark, source_dir).staging)


def import_quality_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report data quality metrics for pending offers by source system."""
    return offers.quality_by_source(
        offers.validate_pending_offers(Exports(spark, source_dir).staging)
    )


def clean_imports(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write typed pending offers with negatives clamped to zero; quarantine unparseable ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.change() as txn:
        loads.append_cleaned_imports(
            txn, loads.get_staging_queue(txn, Exports(spark, source_dir))
        )
    return warehouse.read(loads.CLEANED_IMPORTS)


def process_staging(
    spark: SparkSession,
    source_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Mark each pending offer as successful or failed and return every staging row's status."""
    with Warehouse(spark, warehouse_dir).change() as txn:
        queue = loads.get_staging_queue(txn, Exports(spark, source_dir))
        processed = loads.process_queue(txn, queue, run_time)
    return processed.select("id", "status", "error_message", "processed_at")


def imports_to_products(
    spark: SparkSession, source_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write pending offers as product rows with their category; quarantine invalid ones."""
    exports, warehouse = open_live_tables(spark, source_dir, warehouse_dir)
    with warehouse.change() as txn:
        loads.append_imported_products(
            txn, loads.get_staging_queue(txn, exports), exports.categories
        )
    return warehouse.read(loads.IMPORTED_PRODUCTS)
