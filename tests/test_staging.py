"""Tests for landing file ingestion and staging queue processing. All payloads are synthetic."""

import csv
import json
from datetime import datetime

import pytest

from stallbook.quality.jobs import check_types
from stallbook.sources.exports import Exports
from stallbook.sources.tables import STAGING
from stallbook.staging import jobs, loads
from tests.support import (
    collect_warehouse_tables,
    write_single_product_exports,
    collect_sorted_rows,
    stop,
)

VALID_PAYLOADS = [
    '{"a": "x,\\"y\\"\\\\"}',
    ' {\r\n\t"a": "گل 🎁"\r}\n ',
    '""',
    "null",
    "[1]\r",
    '"#"',
]
# Deliberately corrupted.
INVALID_PAYLOADS = ["", " ", '{"a": "open', "\\", '"', "{} {}", "a\x00b", "\\N"]


def write_landing_csv(path, records, line_ending):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        header = ("id", "source_system", "raw_data")
        csv.writer(file, lineterminator=line_ending).writerows([header, *records])


def write_landing_json(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        json.dumps({"id": n, "source_system": source, "raw_data": raw})
        for n, source, raw in records
    )
    path.write_text("\n".join(lines))


@pytest.mark.parametrize("line_end", [None, "\r\n"], ids=["lf_detected", "crlf_named"])
def test_ingest_preserves_payloads_from_csv_and_json(spark, tmp_path, line_end):
    csv_records = [
        (n, "sheet_upload", raw)
        for n, raw in enumerate(VALID_PAYLOADS + INVALID_PAYLOADS)
    ]
    json_records = [
        (100 + n, None, raw) for n, raw in enumerate(VALID_PAYLOADS + INVALID_PAYLOADS)
    ]
    write_landing_csv(tmp_path / "landing/sheets/a.csv", csv_records, line_end or "\n")
    write_landing_json(tmp_path / "landing/b.json", json_records)

    result_df = jobs.staging_file_ingest(
        spark, str(tmp_path / "landing"), csv_line_end=line_end
    )
    assert collect_sorted_rows(
        result_df, "source_id", "source_system", "raw_data", "accepted"
    ) == [
        (*record, record[2] in VALID_PAYLOADS) for record in csv_records + json_records
    ]
    assert collect_sorted_rows(result_df.filter("accepted"), "id", "status") == [
        (n + 1, "pending") for n in range(2 * len(VALID_PAYLOADS))
    ]


def test_line_endings_are_detected_per_file(spark, tmp_path):
    write_landing_csv(tmp_path / "unix.csv", [(1, "sheet_upload", "[1]")], "\n")
    write_landing_csv(tmp_path / "windows.csv", [(2, "sheet_upload", "[2]")], "\r\n")
    result_df = jobs.staging_file_ingest(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "source_id", "raw_data") == [
        (1, "[1]"),
        (2, "[2]"),
    ]


def test_each_file_is_ingested_once_without_deduplicating_records(
    spark, warehouse, tmp_path
):
    def ingest():
        landing_dir = str(tmp_path / "landing")
        result_df = jobs.staging_file_ingest(
            spark, landing_dir, warehouse_dir=warehouse.folder
        )
        return collect_sorted_rows(result_df, "id", "source_id")

    (tmp_path / "landing").mkdir()
    assert ingest() == []
    write_landing_json(
        tmp_path / "landing/a.json", [(7, "api", "{}"), (7, "api", "{}")]
    )
    assert ingest() == ingest() == [(1, 7), (2, 7)]
    write_landing_json(tmp_path / "landing/b.json", [(5, "api", "{}")])
    (tmp_path / "landing/c.json").write_text("not a record")
    assert ingest() == [(1, 7), (2, 7), (3, 5), (None, None)]
    rejected_df = warehouse.read(loads.REJECTED_RECORDS)
    assert collect_sorted_rows(rejected_df, "unparsed", "reason") == [
        ("not a record", "unparsed_record")
    ]


def test_process_staging_is_idempotent_and_preserves_source_columns(
    spark, warehouse, awkward_dir
):
    jobs.process_staging(spark, awkward_dir, warehouse_dir=warehouse.folder)
    first_run_tables = collect_warehouse_tables(warehouse)
    jobs.process_staging(
        spark,
        awkward_dir,
        warehouse_dir=warehouse.folder,
        run_time=datetime(2030, 1, 1),
    )
    assert collect_warehouse_tables(warehouse) == first_run_tables
    source_cols = ["id", "source_system", "raw_data", "imported_at"]
    exported_df = Exports(spark, awkward_dir).staging
    assert collect_sorted_rows(
        warehouse.read(STAGING), *source_cols
    ) == collect_sorted_rows(exported_df, *source_cols)


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (jobs.clean_imports, loads.UNREADABLE_IMPORTS),
        (jobs.imports_to_products, loads.INVALID_IMPORTS),
    ],
)
def test_each_pending_row_is_either_accepted_or_quarantined(
    spark, warehouse, awkward_dir, job, quarantine
):
    job(spark, awkward_dir, warehouse_dir=warehouse.folder)
    accepted_df = job(spark, awkward_dir, warehouse_dir=warehouse.folder)
    all_ids_df = accepted_df.select(accepted_df.columns[0]).union(
        warehouse.read(quarantine).select("id")
    )
    pending_df = Exports(spark, awkward_dir).staging.filter("status = 'pending'")
    assert collect_sorted_rows(all_ids_df) == collect_sorted_rows(pending_df, "id")


def make_staging_record(record_id, name='"lamp"', extra="0"):
    payload = f'{{"extra": {extra}, "product_name": {name}, "price": {record_id}}}'
    return {"id": record_id, "status": "pending", "raw_data": payload}


def test_payloads_with_long_numbers_or_deep_nesting_are_valid(spark, tmp_path):
    extras = ["9" * 1001, "[" * 5000 + "]" * 5000]
    records = [
        make_staging_record(record_id, '"12 lamps"', extra)
        for record_id, extra in enumerate(extras, 1)
    ]
    source_dir = write_single_product_exports(tmp_path, staging_raw_imports=records)
    expected = [("12 lamps", 1), ("12 lamps", 2)]
    assert (
        collect_sorted_rows(
            jobs.clean_imports(spark, source_dir), "product_name", "raw_price"
        )
        == expected
    )
    products_df = jobs.imports_to_products(spark, source_dir).filter(
        "stock_quantity = 0"
    )
    assert collect_sorted_rows(products_df, "name", "price") == expected
    assert check_types(spark, source_dir).isEmpty()


def test_non_string_product_name_preserves_number_formatting(spark, tmp_path):
    non_strings = [
        "1.50",
        "12345678901234567890.5",
        "1e400",
        "-0",
        '[1.0,"2.0",{"a-1":-2E3}]',
        "true",
    ]
    strings = ["1.50", '"7" \\ 8.0', "[x"]
    records = [
        make_staging_record(*id_and_name)
        for id_and_name in enumerate([*non_strings, *map(json.dumps, strings)])
    ]
    source_dir = write_single_product_exports(tmp_path, staging_raw_imports=records)
    names = collect_sorted_rows(
        jobs.pending_imports(spark, source_dir), "id", "extracted_name"
    )
    assert names == list(enumerate(non_strings + strings))
    assert {
        row.name for row in jobs.imports_to_products(spark, source_dir).collect()
    } == set(strings)


def test_ingested_and_newly_exported_records_share_staging_queue(
    spark, warehouse, tmp_path
):
    options = {"warehouse_dir": warehouse.folder}
    write_landing_csv(
        tmp_path / "landing/a.csv",
        [(70, "sheet", make_staging_record(70)["raw_data"])],
        "\n",
    )
    jobs.staging_file_ingest(spark, str(tmp_path / "landing"), **options)
    initial_dir = write_single_product_exports(
        tmp_path / "1", staging_raw_imports=[make_staging_record(1)]
    )
    cleaned_df = jobs.clean_imports(spark, initial_dir, **options)
    assert collect_sorted_rows(cleaned_df, "id", "raw_price") == [(1, 70), (2, 1)]
    jobs.process_staging(spark, initial_dir, **options)

    updated_dir = write_single_product_exports(
        tmp_path / "2",
        staging_raw_imports=[make_staging_record(1), make_staging_record(5)],
    )
    assert collect_sorted_rows(
        jobs.imports_to_products(spark, updated_dir, **options), "import_id"
    ) == [(5,)]
    queue_df = jobs.process_staging(
        spark, updated_dir, **options, run_time=datetime(2026, 10, 2)
    )
    assert [(row[0], row[-1].day) for row in collect_sorted_rows(queue_df)] == [
        (1, 1),
        (2, 1),
        (5, 2),
    ]


def test_interrupted_import_run_completes_on_retry(
    spark, warehouse, tmp_path, monkeypatch
):
    payloads = [
        make_staging_record(1)["raw_data"],
        make_staging_record(2, "7")["raw_data"],
        "[]",
        "{",
    ]
    write_landing_csv(
        tmp_path / "landing/a.csv",
        [(n, "sheet", p) for n, p in enumerate(payloads)],
        "\n",
    )
    options = {
        "source_dir": write_single_product_exports(tmp_path / "shop"),
        "warehouse_dir": warehouse.folder,
    }

    def run_import():
        result_df = jobs.supplier_import_run(
            spark, str(tmp_path / "landing"), **options
        )
        return [
            outcome
            for _, outcome in collect_sorted_rows(result_df, "source_id", "outcome")
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "process_queue", stop)
        run_import()
    assert run_import() == ["imported", "unusable", "not_object", "not_json"]
    version = warehouse.snapshot().version
    assert len(run_import()) == 4
    assert warehouse.snapshot().version == version
