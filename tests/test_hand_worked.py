"""Tests comparing reports with hand-calculated results, independently of their reference SQL."""

from datetime import date

import pytest

from stallbook.catalog.jobs import stock_cover
from stallbook.customers import jobs as customers
from stallbook.monitoring.jobs import slowest_statements
from stallbook.quality.jobs import check_double_entries
from tests.support import write_single_product_exports, collect_sorted_rows, make_sale

JUNE, AUGUST = date(2026, 6, 1), date(2026, 8, 1)


def sample(
    pid: int, query_text: str, elapsed_seconds: int, state: str = "active"
) -> dict:
    timestamps = {
        "query_start": "2026-09-01T00:00:00",
        "sampled_at": f"2026-09-01T00:00:{elapsed_seconds:02}",
    }
    return {
        "pid": pid,
        "database_name": "shop",
        "state": state,
        "query_text": query_text,
        **timestamps,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write exports where customer 1 buys from both stores separately, customer 2 in one basket."""
    product_defaults = {"category_id": 1, "status": "active", "stock_quantity": 10}
    pan_sale_fields = {"product_id": 2, "unit_price_at_sale": "20"}
    inventory_defaults = {"product_id": 1, "last_updated": "2026-08-20T00:00:00"}
    return write_single_product_exports(
        tmp_path_factory.mktemp("shop"),
        stores=[{"id": 1, "name": "east"}, {"id": 2, "name": "west"}],
        products=[
            {
                "id": 1,
                "store_id": 1,
                "name": "kettle",
                "price": "5",
                **product_defaults,
            },
            {"id": 2, "store_id": 2, "name": "pan", "price": "20", **product_defaults},
        ],
        inventory=[
            {"id": 1, "quantity": 8, **inventory_defaults},
            {"id": 2, "quantity": 8, **inventory_defaults},
            {
                "id": 3,
                "quantity": 50,
                **inventory_defaults,
                "last_updated": "2026-07-01T00:00:00",
            },
        ],
        customer_accounts=[
            {"customer_id": 1, "city": "Port", "registration_date": "2026-06-10"},
            {"customer_id": 2, "city": "Hill", "registration_date": "2026-08-31"},
            {"customer_id": 3, "city": "Hill"},
        ],
        customer_feed=[{"delivery_id": 1, "customer_id": 2, "city": "Port"}],
        sales_transactions=[
            make_sale(1, customer_id=1, sale_date="2026-06-15", quantity_sold=3),
            make_sale(2, customer_id=1, **pan_sale_fields),
            make_sale(3, customer_id=2, basket_id=7),
            make_sale(4, customer_id=2, basket_id=7),
            make_sale(
                5, customer_id=2, basket_id=7, quantity_sold=2, **pan_sale_fields
            ),
            make_sale(6, quantity_sold=2),
        ],
        session_activity=[
            sample(1, "report", 2),
            sample(1, "report", 5),
            sample(2, "report", 3),
            sample(3, "export", 7),
            sample(4, "export", 50, "idle"),
        ],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (stock_cover, [(1, 1, 8, -2, 4, 62.0), (2, 2, None, None, 3, None)]),
        (
            customers.cross_store_customers,
            [("cross_store", 1, 2, 35, 12.5, 0.25), ("other", 1, 1, 50, 10.0, 0.5)],
        ),
        (
            customers.cross_store_buying_patterns,
            [(1, "Port", None, 2, 2, 35, AUGUST, 1)],
        ),
        (
            customers.customer_mart_demographics,
            [
                ("Hill", None, 1, 0, 0, 0, 0, None, None),
                ("Port", None, 2, 2, 1, 85, 35, 0.25, 0.5),
            ],
        ),
        (
            customers.new_customer_sales,
            [
                (JUNE, "new", 1, 1, 15),
                (AUGUST, "existing", 1, 1, 20),
                (AUGUST, "new", 1, 3, 50),
                (AUGUST, "unknown", 0, 1, 10),
            ],
        ),
        (
            customers.customer_retention,
            [(JUNE, 0, 1, 1.0), (JUNE, 2, 1, 1.0), (AUGUST, 0, 1, 1.0)],
        ),
        (
            slowest_statements,
            [("export", 1, 7_000_000, 7_000_000), ("report", 2, 8_000_000, 5_000_000)],
        ),
        (check_double_entries, [("inventory", 1, 2), ("sales_transactions", 3, 2)]),
    ],
)
def test_report_matches_expected_rows(spark, shop, job, expected):
    assert collect_sorted_rows(job(spark, shop)) == expected
