"""Load the operational tables into a warehouse and modify them while enforcing constraints."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.live import (
    ADDED_SALES,
    REMOVED_ROWS,
    LiveTables,
    record_export_version,
    store,
)
from stallbook.catalog.tree import delete_subtrees
from stallbook.operators.cascade import cascade_delete
from stallbook.operators.constraints import count_broken_rows
from stallbook.operators.merge import find_new_rows
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.tables import (
    CATEGORIES,
    INVENTORY,
    OPERATIONAL_TABLES,
    PRODUCTS,
    SALES,
    STORES,
)
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse


def load_operational_tables(warehouse: Warehouse, exports: Exports) -> dict[str, int]:
    """Create and atomically load the six tables, loading none if any row violates a constraint.

    Returns the number of invalid rows per table. Rows identical to stored ones are skipped, so
    the load is idempotent; new rows are validated together with the stored rows.
    """
    with warehouse.change() as txn:
        incoming, combined = {}, {}
        for table in OPERATIONAL_TABLES:
            txn.create(table)
            exported, stored = exports.read(table), txn.read(table)
            incoming[table.name] = (
                exported if stored.isEmpty() else exported.exceptAll(stored)
            )
            combined[table.name] = stored.unionByName(incoming[table.name])

        checks = (
            partial(
                count_broken_rows,
                combined[table.name],
                _drop_external_foreign_keys(table),
                combined.get,
            )
            for table in OPERATIONAL_TABLES
        )
        invalid_counts = dict(
            zip(incoming, run_concurrently(txn.spark, *checks), strict=True)
        )
        if not any(invalid_counts.values()):
            appends = (
                partial(txn.append, table, incoming[table.name])
                for table in OPERATIONAL_TABLES
            )
            run_concurrently(txn.spark, *appends)
            for table in OPERATIONAL_TABLES:
                record_export_version(txn, exports, table)
    return invalid_counts


def delete_stores(
    txn: WarehouseTransaction, exports: Exports, store_ids: DataFrame
) -> DataFrame:
    """Delete stores, cascading to products, inventory and sales; return the deletion log rows."""
    live = LiveTables.of(txn, exports)
    tables = {table: live.base(table) for table in (STORES, PRODUCTS, INVENTORY, SALES)}
    if ADDED_SALES in txn:
        tables[ADDED_SALES] = find_new_rows(txn.read(ADDED_SALES), tables[SALES], "id")
    tables_by_name = {table.name: df for table, df in tables.items()}
    deletion = cascade_delete(list(tables), tables_by_name.get, store_ids)
    deletion_log = deletion.removed.replace(ADDED_SALES.name, SALES.name, "table_name")
    *_, removed = run_concurrently(
        txn.spark,
        *(
            partial(store, txn, exports, *remaining)
            for remaining in deletion.remaining.items()
        ),
        lambda: txn.append(REMOVED_ROWS, deletion_log.toDF(*REMOVED_ROWS.columns)),
    )
    return removed


def delete_categories(
    txn: WarehouseTransaction, exports: Exports, category_ids: DataFrame
) -> DataFrame:
    """Delete the requested subtrees that no product references; return each request's outcome."""
    live = LiveTables.of(txn, exports)
    categories = live.categories
    outcomes, remaining = delete_subtrees(categories, live.products, category_ids)
    store(txn, exports, CATEGORIES, remaining)
    removed = find_new_rows(categories, txn.read(CATEGORIES), "id")
    deletion_log = removed.select(F.lit(CATEGORIES.name), "id", F.lit(None))
    txn.append(REMOVED_ROWS, deletion_log.toDF(*REMOVED_ROWS.columns))
    return outcomes


def _drop_external_foreign_keys(table: Table) -> Table:
    """Return ``table`` without foreign keys to tables outside the load, e.g. customer accounts."""
    loaded_names = {loaded_table.name for loaded_table in OPERATIONAL_TABLES}
    fields = (
        (
            replace(field, refers_to=None)
            if field.refers_to and field.refers_to.table not in loaded_names
            else field
        )
        for field in table.fields
    )
    return replace(table, fields=tuple(fields))
