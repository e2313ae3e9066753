"""Streams end in the same tables however their input is batched, ordered or interrupted."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallbook.catalog.views import category_names, store_names
from stallbook.mart.jobs import dim_product_load
from stallbook.mart.pending import PENDING_PRODUCTS, read_current_products
from stallbook.mart.tables import DIM_PRODUCT
from stallbook.sales.star import SalesStar
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Field, Table
from stallbook.sources.tables import (
    EXPORTED_TABLES,
    INVENTORY,
    PRODUCT_FEED,
    SALES,
    SALES_FEED,
    STAGING,
)
from stallbook.sql import load_job_statement
from stallbook.streaming import dashboards, jobs, live_products, runner
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    write_single_product_exports,
    collect_sorted_rows,
    make_sale,
)

# Each job with the table that it streams, and its generated key if it has one.
STREAMS = [
    (jobs.stream_clean_imports, STAGING, None),
    (jobs.stream_fact_sales, SALES_FEED, "sales_key"),
    (jobs.stream_dim_product_upsert, PRODUCT_FEED, "product_key"),
    (jobs.stream_monthly_store_sales, SALES, None),
    (jobs.stream_top_products, SALES, None),
    (jobs.stream_stock_trend, INVENTORY, None),
]


def fail_after_publish(exactly_once):
    """Makes a batch fail at the worst moment: published, but not yet known to Spark as done."""

    def wrapped(*arguments):
        def apply(batch, batch_id):
            exactly_once(*arguments)(batch, batch_id)
            raise InterruptedError

        return apply

    return wrapped


@pytest.mark.parametrize(
    ("job", "source", "key"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_shuffled_batches_with_a_stop_give_the_batch_result(
    spark, warehouse, tmp_path, awkward_dir, monkeypatch, job, source, key
):
    for table in EXPORTED_TABLES:
        if table != source:
            (tmp_path / f"{table.name}.parquet").symlink_to(
                Path(awkward_dir, f"{table.name}.parquet")
            )
    arriving = tmp_path / f"{source.name}.parquet"
    arriving.mkdir()
    rows = generate_edge_case_tables()[source.name]
    random.Random(9).shuffle(rows)
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)

    def arrive(part):
        pq.write_table(
            make_arrow_table(source, rows[part]),
            arriving / f"from-{part.start}.parquet",
        )

    def run():
        return job(spark, str(tmp_path), warehouse_dir=warehouse.folder)

    run()
    arrive(slice(0, 60))
    early = run()
    arrive(slice(60, 140))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner, "exactly_once", fail_after_publish(runner.exactly_once))
        run()
    arrive(slice(140, -3))
    arrive(slice(-3, None))
    final = run()

    assert_matches_sql(final, load_job_statement(job), awkward_dir, ignore=[key])
    if key:
        identity = final.columns[:2]
        assert final.select(key).distinct().count() == final.count()
        assert set(collect_sorted_rows(early, *identity)) <= set(
            collect_sorted_rows(final, *identity)
        )


def test_a_stream_with_an_interval_takes_up_files_until_it_is_stopped(
    spark, warehouse, tmp_path
):
    arriving = tmp_path / "inventory.parquet"
    arriving.mkdir()

    def arrive_and_wait(number):
        record = {"id": number, "product_id": 1, "quantity": number}
        pq.write_table(make_arrow_table(INVENTORY, [record]), tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(arriving / f"{number}.parquet")
        deadline = time.monotonic() + 120
        while warehouse.snapshot().version < number and time.monotonic() < deadline:
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        options = {"warehouse_dir": warehouse.folder, "every": "100 milliseconds"}
        running = pool.submit(jobs.stream_stock_trend, spark, str(tmp_path), **options)
        try:
            arrive_and_wait(1)
            arrive_and_wait(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(running.result()) == [(1, 2, 2, None, 1.5)]


def test_the_stock_table_is_rewritten_only_when_it_has_doubled(spark, warehouse):
    sizes = []
    for number in range(5):
        batch = make_df(
            spark, INVENTORY, [{"id": number, "product_id": 1, "quantity": number}]
        )
        with warehouse.change() as change:
            dashboards.add_stock_records(change, batch)
        sizes.append(warehouse.read(dashboards.LIVE_STOCK).count())
    assert sizes == [1, 2, 1, 2, 1]
    assert collect_sorted_rows(dashboards.stock_trend(warehouse.snapshot())) == [
        (1, 5, 4, None, 3.0)
    ]


def test_a_batch_that_fails_midway_leaves_nothing_and_is_applied_again(
    spark, warehouse
):
    numbers = Table("numbers", (Field("id", "bigint"),))
    failures = [InterruptedError]

    def step(change, batch):
        change.append(numbers, batch)
        if failures:
            raise failures.pop()

    apply = runner.exactly_once(warehouse, "numbers", step)
    with pytest.raises(InterruptedError):
        apply(spark.range(2), 0)
    assert numbers not in warehouse
    apply(spark.range(2), 0)
    apply(spark.range(2), 0)
    assert collect_sorted_rows(warehouse.read(numbers)) == [(0,), (1,)]


@pytest.fixture
def shop(spark, tmp_path):
    listed = {"store_id": 1, "category_id": 1, "price": "5"}
    products = [{"id": n, "name": f"product {n}", **listed} for n in range(1, 31)]
    return Exports(
        spark, write_single_product_exports(tmp_path / "shop", products=products)
    )


def test_small_batches_leave_the_product_dimension_in_place(spark, warehouse, shop):
    files = dim_product_load(
        spark, shop.folder, warehouse_dir=warehouse.folder
    ).inputFiles()
    names = store_names(shop.stores), category_names(shop.categories)

    def renamed_after(*deliveries):
        feed = [
            {
                "delivery_id": number,
                "product_id": product,
                "name": f"new {number}",
                "price": "1",
            }
            for number, product in deliveries
        ]
        with warehouse.change() as change:
            live_products.merge_product_changes(
                change, make_df(spark, PRODUCT_FEED, feed), *names
            )
        renamed = read_current_products(warehouse.snapshot()).filter("price = 1")
        return collect_sorted_rows(renamed, "product_key", "product_name")

    assert renamed_after((5, 2), (6, 99)) == [(2, "new 5"), (31, "new 6")]
    assert renamed_after((4, 2), (7, 99)) == [(2, "new 5"), (31, "new 7")]
    assert warehouse.read(DIM_PRODUCT).inputFiles() == files
    assert renamed_after((8, 98)) == [(2, "new 5"), (31, "new 7"), (32, "new 8")]
    assert PENDING_PRODUCTS not in warehouse


def test_one_sale_changes_the_best_sellers_without_rewriting_the_totals(
    spark, warehouse, shop
):
    def best_after(*sales):
        star = SalesStar.from_exports(shop, 2026, make_df(spark, SALES, sales))
        with warehouse.change() as change:
            dashboards.add_product_sales(change, star, 1)
        return collect_sorted_rows(
            warehouse.read(dashboards.LIVE_TOP_PRODUCTS), "product_name", "total_sold"
        )

    august = [make_sale(n, product_id=n, quantity_sold=n) for n in range(1, 6)]
    of_july = ("product 1", 1)
    assert best_after(*august, make_sale(6, sale_date="2026-07-01")) == [
        of_july,
        ("product 5", 5),
    ]
    files = set(warehouse.read(dashboards.LIVE_PRODUCT_SALES).inputFiles())
    assert best_after(make_sale(7, product_id=4, quantity_sold=2)) == [
        of_july,
        ("product 4", 6),
    ]
    assert files < set(warehouse.read(dashboards.LIVE_PRODUCT_SALES).inputFiles())
