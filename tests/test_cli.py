"""Tests for the command-line interface."""

import pytest

from stallbook.cli import build_parser, main
from stallbook.registry import get_all_jobs
from stallbook.sales.jobs import top_products
from tests.support import TINY_DATA_DIR, collect_sorted_rows


def test_every_job_is_a_documented_command():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_options_are_passed_to_job(spark, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "top_products",
            TINY_DATA_DIR,
            "--month",
            "3",
            "--k",
            "2",
            "--save-to",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        top_products(spark, TINY_DATA_DIR, month=3, k=2)
    )


def test_sql_command_queries_exports_and_warehouse_tables(spark, warehouse, capsys):
    warehouse_args = ["--warehouse-dir", warehouse.folder]
    main(
        [
            "dim_customer_load",
            TINY_DATA_DIR,
            *warehouse_args,
            "--run-time",
            "2031-02-03T04:05",
            "--show",
            "0",
        ]
    )
    query = "SELECT etl_created_at FROM dim_customer JOIN customer_accounts USING (customer_id)"
    main(["sql", TINY_DATA_DIR, *warehouse_args, "--query", query])
    assert "2031-02-03 04:05:00" in capsys.readouterr().out


def test_compact_prints_obsolete_directories(spark, warehouse, capsys):
    main(["dim_time_load", TINY_DATA_DIR, "--warehouse-dir", warehouse.folder])
    capsys.readouterr()
    main(["compact", warehouse.folder, "--max-loads", "1", "--keep-versions", "1"])
    assert capsys.readouterr().out.count("/tables/dim_time/") == 2


def test_invalid_option_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["top_products", TINY_DATA_DIR, "--month", "August"])
    assert "invalid int value" in capsys.readouterr().err
