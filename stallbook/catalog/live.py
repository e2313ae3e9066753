"""Current state of the operational tables: the export with later warehouse changes applied.

Every job with a warehouse reads these tables through ``LiveTables``, so one job's inserts and
deletes are visible to the next. A table is copied into the warehouse on its first write, along
with the version of its source export. A newer export supersedes that copy, but the warehouse's
own inserts and deletes are still applied on top.
"""

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup
from stallbook.operators.merge import find_new_rows
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Field, Table
from stallbook.sources.tables import (
    CATEGORIES,
    DELIVERY_ID,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
)
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse

LIVE_TABLES = (STORES, CATEGORIES, PRODUCTS, INVENTORY, SALES)

# Source of truth for accepted feed sales. ``added_in`` is the version that inserted the sale.
ADDED_SALES = SALES.named("added_sales").with_fields(Field("added_in", "bigint"))

# Maps feed messages to product ids, to prevent duplicate inserts and id reuse.
INSERTED_LISTINGS = Table(
    "inserted_listings", (DELIVERY_ID, Field("product_id", "bigint"))
)

# Log of all deleted rows. ``store_id`` is the store whose delete cascaded to the row, if any.
REMOVED_ROWS = Table(
    "removed_rows",
    (
        Field("table_name", "string"),
        Field("row_id", "bigint"),
        Field("store_id", "bigint"),
    ),
)

_EXPORT_VERSION_KEY = "from_export"
_TABLES_BY_NAME = {table.name: table for table in LIVE_TABLES}


@dataclass(frozen=True)
class LiveTables(Exports):
    """The operational tables as of a snapshot. Given a transaction, reads reflect its writes."""

    snapshot: Snapshot

    @classmethod
    def of(cls, snapshot: Snapshot, exports: Exports) -> "LiveTables":
        return cls(exports.spark, exports.folder, snapshot)

    def read(self, table: Table | str) -> DataFrame:
        live_table = _TABLES_BY_NAME.get(
            table if isinstance(table, str) else table.name
        )
        if live_table is None:
            return super().read(table)
        rows = self.base(live_table)
        if live_table == SALES and ADDED_SALES in self.snapshot:
            added_sales = self.snapshot.read(ADDED_SALES).select(rows.columns)
            return rows.union(find_new_rows(added_sales, rows, "id"))
        return rows

    def base(self, table: Table) -> DataFrame:
        """Return the current rows of one of the ``LIVE_TABLES``, excluding ``ADDED_SALES``."""
        if self.is_stored(table):
            return self.snapshot.read(table)
        rows = super().read(table)
        if table == PRODUCTS and INSERTED_LISTINGS in self.snapshot:
            inserted_ids = self.snapshot.read(INSERTED_LISTINGS).selectExpr(
                "product_id AS id"
            )
            inserted = self.snapshot.read(PRODUCTS).join(
                inserted_ids, "id", "left_semi"
            )
            rows = rows.unionByName(find_new_rows(inserted, rows, "id"))
        if REMOVED_ROWS in self.snapshot:
            rows = self.never_removed(rows, table.key, table.name)
            for field in table.fields:
                if field.refers_to and field.refers_to.cascade:
                    rows = self.never_removed(rows, field.name, field.refers_to.table)
        return rows

    def never_removed(
        self, rows: DataFrame, join_key: str, table_name: str
    ) -> DataFrame:
        """Drop rows whose ``join_key`` was deleted from ``table_name``. Needs an ``id`` column."""
        if REMOVED_ROWS not in self.snapshot:
            return rows
        removed = self.snapshot.read(REMOVED_ROWS).filter(
            F.col("table_name") == table_name
        )
        removed_ids = removed.select(F.col("row_id").alias(join_key))
        return lookup(rows, removed_ids, join_key, "left_anti", spread_by="id").select(
            rows.columns
        )

    def is_stored(self, table: Table) -> bool:
        """Return whether the warehouse holds the table and no newer export supersedes it."""
        if table not in self.snapshot or not self.snapshot.tables[table.name].folders:
            return False
        recorded_version = self.snapshot.note(table, _EXPORT_VERSION_KEY)
        return recorded_version is None or self.edition(table) in (
            None,
            recorded_version,
        )

    def state(self, *tables: Table) -> int:
        """Return a fingerprint that changes whenever any table's ``base`` may have changed."""
        data_dirs = [
            self.snapshot.tables[t.name].folders for t in tables if t in self.snapshot
        ]
        return (self.edition(*tables) or 0) ^ crc32(repr(data_dirs).encode())


def open_live_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> tuple[LiveTables, Warehouse]:
    """Return the operational tables as of the current snapshot, along with the warehouse."""
    warehouse = Warehouse(spark, warehouse_dir)
    return LiveTables(spark, source_dir, warehouse.snapshot()), warehouse


def store(
    change: WarehouseTransaction, exports: Exports, table: Table, rows: DataFrame
) -> None:
    """Overwrite a live table with ``rows``, which stay current until a newer export arrives."""
    change.replace(table, rows)
    record_export_version(change, exports, table)


def ensure_stored(change: WarehouseTransaction, exports: Exports, table: Table) -> None:
    live = LiveTables.of(change, exports)
    if not live.is_stored(table):
        store(change, exports, table, live.base(table))


def record_export_version(
    change: WarehouseTransaction, exports: Exports, table: Table
) -> None:
    change.set_note(table, _EXPORT_VERSION_KEY, exports.edition(table) or 0)


def record_sales(
    change: WarehouseTransaction, exports: Exports, messages: DataFrame
) -> None:
    """Append accepted feed messages, one per transaction id, skipping existing or deleted sales."""
    live = LiveTables.of(change, exports)
    incoming = messages.withColumnRenamed("transaction_id", "id")
    sales = live.never_removed(incoming, "id", SALES.name)
    change.create(ADDED_SALES)
    existing_ids = (
        live.base(SALES).select("id").union(change.read(ADDED_SALES).select("id"))
    )
    new_sales = find_new_rows(sales, existing_ids, "id").withColumn(
        "added_in", F.lit(change.version + 1)
    )
    change.append(ADDED_SALES, new_sales)
