"""Helpers for building small test inputs and comparing results against reference SQL."""

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.schema import Table
from stallbook.sources.tables import EXPORTED_TABLES
from stallbook.sources.warehouse import Warehouse

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TINY_DATA_DIR = str(DATA_DIR / "sf0.001")
SMALL_DATA_DIR = str(DATA_DIR / "sf0.01")

_ARROW_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(15,2)": (pa.decimal128(15, 2), Decimal),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
}
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def large_table_settings(rows_per_task: int) -> dict[str, str]:
    """Return Spark settings that force large-table plans (split, salted, shuffled) on small tables."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(64 * rows_per_task),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Convert dict rows to Arrow, parsing date, timestamp and decimal strings. Omitted columns are null."""
    assert {column for row in rows for column in row} <= set(table.columns)
    columns = {}
    for field in table.fields:
        arrow_type, parse = _ARROW_TYPES[field.type]
        values = [row.get(field.name) for row in rows]
        columns[field.name] = pa.array(
            [None if v is None else parse(v) for v in values], arrow_type
        )
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_exports(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write every exported table to ``folder`` and return its path. Omitted tables are empty."""
    assert set(rows_by_table) <= {table.name for table in EXPORTED_TABLES}
    folder.mkdir(exist_ok=True)
    for table in EXPORTED_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def write_single_product_exports(
    folder: Path, **rows_by_table: Sequence[Mapping]
) -> str:
    """Write the given tables with a default catalog of store 1, category 1 and product 1."""
    catalog = {
        "stores": [{"id": 1, "name": "corner shop"}],
        "categories": [{"id": 1, "name": "kitchen"}],
        "products": [
            {"id": 1, "store_id": 1, "category_id": 1, "name": "kettle", "price": "5"}
        ],
    }
    return write_exports(folder, **catalog | rows_by_table)


def make_sale(sale_id: int, **overrides) -> dict:
    """Build a sale record, defaulting to one unit of product 1."""
    defaults = {
        "product_id": 1,
        "sale_date": "2026-08-01",
        "quantity_sold": 1,
        "unit_price_at_sale": "5",
    }
    return {"id": sale_id, **defaults, **overrides}


def stop(*_arguments, **_options):
    """Raise InterruptedError. Patch this over any step to interrupt a job at that point."""
    raise InterruptedError


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a module's function and return a list that collects each call's positional arguments."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def collect_warehouse_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    snapshot = warehouse.snapshot()
    return {name: collect_sorted_rows(snapshot.read(name)) for name in snapshot.tables}


def run_sql(sql: str, folder: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with nulls last."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ignore: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match the query's, including row order if it ends in ORDER BY."""
    relation = run_sql(sql, folder)
    types = [str(dtype).lower() for dtype in relation.types]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, types, strict=True)
    ]
    compared_indices = [
        index for index, name in enumerate(df.columns) if name not in ignore
    ]
    actual, expected = (
        [tuple(row[index] for index in compared_indices) for row in rows]
        for rows in (df.collect(), relation.fetchall())
    )
    if not re.search(r"\nORDER BY .*\n\Z", sql):
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
