"""Spark SQL views over the tables, for ad hoc queries."""

from stallbook.catalog.live import LIVE_TABLES, LiveTables
from stallbook.mart.pending import PENDING_PRODUCTS, read_current_products
from stallbook.mart.tables import DIM_PRODUCT
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Warehouse


def register_views(exports: Exports, warehouse: Warehouse | None = None) -> None:
    """Register a temporary view for each exported table and each warehouse table.

    A warehouse table takes precedence over an export with the same name. The views are pinned to
    the snapshot that is current at registration.
    """
    views = {table.name: exports.read(table) for table in exports.present()}
    if warehouse:
        snapshot = warehouse.snapshot()
        live_tables = LiveTables.of(snapshot, exports)
        views |= {name: snapshot.read(name) for name in snapshot.tables}
        views |= {
            table.name: live_tables.read(table)
            for table in LIVE_TABLES
            if table.name in views
        }
        if PENDING_PRODUCTS in snapshot:
            views[DIM_PRODUCT.name] = read_current_products(snapshot)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
