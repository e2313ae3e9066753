"""Tests for loading the sales fact table with customer surrogate keys."""

from stallbook.mart import facts, loads
from stallbook.mart.tables import FACT_SALES
from stallbook.sources.exports import Exports
from tests.support import (
    record_calls,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
    settings,
)


def test_customer_join_runs_before_other_surrogate_keys_are_added(
    spark, warehouse, tmp_path, large_plan, monkeypatch
):
    lookup_calls = record_calls(monkeypatch, facts, "lookup")
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[
            make_sale(1, customer_id=8),
            make_sale(2),
            make_sale(3, customer_id=404),
        ],
        customer_accounts=[{"customer_id": 8}],
    )
    loads.ensure_customer_mart(warehouse, Exports(spark, export_dir), 2026)
    keys = collect_sorted_rows(
        warehouse.read(FACT_SALES), "transaction_id", "customer_key"
    )
    assert keys == [(1, 1), (2, None), (3, None)]
    (join_input_df,) = (
        df for df, _, join_key, *_ in lookup_calls if join_key == "customer_id"
    )
    assert [column for column in join_input_df.columns if column.endswith("_key")] == []


def test_sales_are_not_joined_to_a_large_customer_dimension(
    spark, warehouse, tmp_path, monkeypatch
):
    lookup_calls = record_calls(monkeypatch, facts, "lookup")
    export_dir = write_single_product_exports(
        tmp_path / "shop",
        sales_transactions=[make_sale(n, customer_id=n) for n in range(20_000)],
        customer_accounts=[
            {"customer_id": 2 * n, "city": f"{n**3:x}"} for n in range(20_000)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        loads.ensure_customer_mart(warehouse, Exports(spark, export_dir), 2026)
    keys = collect_sorted_rows(
        warehouse.read(FACT_SALES), "transaction_id", "customer_key"
    )
    assert keys == [(n, None if n % 2 else n // 2 + 1) for n in range(20_000)]
    assert [join_key for _, _, join_key, *_ in lookup_calls] == ["product_id"]
