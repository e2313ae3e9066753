"""Tests for warehouse state after catalog changes and for sorted table layouts."""

from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.catalog import changes, jobs, layouts, tree
from stallbook.sources.exports import Exports
from stallbook.sources.tables import (
    CATEGORIES,
    INVENTORY,
    OPERATIONAL_TABLES,
    PRODUCTS,
    SALES,
    STORES,
)
from tests.support import (
    TINY_DATA_DIR,
    collect_warehouse_tables,
    make_df,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
)


def test_valid_load_preserves_rows_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        jobs.operational_load(spark, TINY_DATA_DIR, warehouse_dir=warehouse.folder)
    reader = Exports(spark, TINY_DATA_DIR)
    assert collect_warehouse_tables(warehouse) == {
        table.name: collect_sorted_rows(reader.read(table))
        for table in OPERATIONAL_TABLES
    }


def test_invalid_row_leaves_all_operational_tables_empty(spark, warehouse, tmp_path):
    export_dir = write_single_product_exports(
        tmp_path / "shop", sales_transactions=[make_sale(1), make_sale(2, product_id=9)]
    )
    jobs.operational_load(spark, export_dir, warehouse_dir=warehouse.folder)
    assert collect_warehouse_tables(warehouse) == {
        table.name: [] for table in OPERATIONAL_TABLES
    }


def test_incremental_load_is_validated_against_existing_rows(
    spark, warehouse, tmp_path
):
    def load_sales(name, *sales):
        reader = Exports(
            spark,
            write_single_product_exports(tmp_path / name, sales_transactions=sales),
        )
        return changes.load_operational_tables(warehouse, reader)[SALES.name]

    assert load_sales("first", make_sale(1, customer_id=404)) == 0
    assert load_sales("clashing", make_sale(1, quantity_sold=2), make_sale(2)) == 2
    assert load_sales("fitting", make_sale(3)) == 0
    assert collect_sorted_rows(warehouse.read(SALES), "id") == [(1,), (3,)]


def test_cascade_delete_reconciles_with_input_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    deleted_df = jobs.store_cascade_delete(
        spark, awkward_dir, warehouse_dir=warehouse.folder
    )
    deleted_keys = set(collect_sorted_rows(deleted_df, "table_name", "row_id"))
    for table in (STORES, PRODUCTS, INVENTORY, SALES):
        exported = collect_sorted_rows(Exports(spark, awkward_dir).read(table))
        remaining = [
            row for row in exported if (table.name, row[0]) not in deleted_keys
        ]
        assert collect_sorted_rows(warehouse.read(table)) == remaining != exported
    assert jobs.store_cascade_delete(
        spark, awkward_dir, warehouse_dir=warehouse.folder
    ).isEmpty()


def test_subtree_delete_skips_blocked_requests_and_removes_unused_cycles(
    spark, warehouse, tmp_path
):
    parents = {1: 2, 2: None, 3: 2, 4: 3, 5: 2, 6: 7, 7: 6}
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        categories=[
            {"id": n, "name": "c", "parent_id": parent} for n, parent in parents.items()
        ],
        catalog_edits=[
            {"edit_kind": "delete_category", "category_id": n} for n in (2, 3, 3, 6, 9)
        ],
    )
    outcomes_df = jobs.category_subtree_delete(
        spark, export_dir, warehouse_dir=warehouse.folder
    )
    assert collect_sorted_rows(outcomes_df) == [
        (2, "blocked", 5, 1),
        (3, "deleted", 2, 0),
        (6, "deleted", 2, 0),
        (9, "unknown", 0, 0),
    ]
    assert collect_sorted_rows(warehouse.read(CATEGORIES), "id") == [(1,), (2,), (5,)]


def test_category_paths_have_no_depth_limit(spark):
    chain = [
        {"id": n, "name": str(n), "parent_id": n - 1 or None} for n in range(1, 151)
    ]
    cycle = [
        {"id": 200 + n, "name": "ring", "parent_id": 200 + (n + 1) % 37}
        for n in range(37)
    ]
    paths_df = tree.build_category_paths(make_df(spark, CATEGORIES, chain + cycle))
    assert collect_sorted_rows(paths_df.dropna(), "category_id", "depth") == [
        (n, n) for n in range(1, 151)
    ]
    assert paths_df.filter("depth = 150").first().path == " > ".join(
        map(str, range(1, 151))
    )


def test_products_insert_is_idempotent_and_preserves_existing_rows(
    spark, warehouse, awkward_dir
):
    first_run_df, second_run_df = (
        jobs.products_insert(spark, awkward_dir, warehouse_dir=warehouse.folder)
        for _ in range(2)
    )
    assert collect_sorted_rows(first_run_df) == collect_sorted_rows(second_run_df)
    assert first_run_df.select("outcome").distinct().count() == 7

    exported_df = Exports(spark, awkward_dir).products
    stored_df = warehouse.read(PRODUCTS)
    assert exported_df.exceptAll(stored_df).isEmpty()
    assert (
        stored_df.count()
        == exported_df.count() + first_run_df.filter("outcome = 'inserted'").count()
    )
    assert (
        stored_df.dropna(subset="sku")
        .groupBy("sku")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("layout", layouts.LAYOUTS, ids=lambda layout: layout.name)
def test_layout_writes_all_rows_to_sorted_non_overlapping_files(
    spark, warehouse, large_plan, layout
):
    source_df = Exports(spark, TINY_DATA_DIR).read(layout.source)
    with warehouse.change() as transaction:
        layout.write(transaction, source_df)
    written_df = warehouse.read(layout.name)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        source_df, *written_df.columns
    )

    def sort_key(row):
        values = ((row[name], name in layout.descending) for name in layout.order)
        return [
            (value is None, -value if descending else value)
            for value, descending in values
        ]

    keys_per_file = sorted(
        [
            sort_key(row)
            for row in pq.ParquetFile(urlparse(path).path).read().to_pylist()
        ]
        for path in written_df.inputFiles()
    )
    assert len(keys_per_file) > 1
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )

    lookup_value = source_df.agg(F.max(layout.order[0])).first()[0]
    matched_df = layout.find(warehouse.snapshot(), lookup_value)
    assert (
        matched_df.count()
        == source_df.filter(F.col(layout.order[0]) == lookup_value).count()
    )
