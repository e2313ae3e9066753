"""End-to-end tests on a dataset small enough to verify by hand. Amounts are in millions."""

from decimal import Decimal

import pytest

from stallbook.plans.full_run import warehouse_full_run
from stallbook.sources.warehouse import Warehouse
from stallbook.summaries.jobs import store_sales_lookup
from tests.support import collect_sorted_rows, write_exports

CATEGORY_PARENTS = {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 2, 7: 3, 8: 3}

# Product ID -> (store ID, category ID, price, stock, units sold by MM-DD date in 2026).
PRODUCTS = {
    1: (1, 7, "68", 12, {"01-15": 2, "01-20": 1, "03-01": 2}),
    2: (1, 8, "55", 8, {"01-10": 3, "04-02": 1, "06-03": 2}),
    3: (2, 5, "1.25", 30, {"02-05": 5, "03-15": 3, "06-19": 7}),
    4: (2, 6, "2.3", 20, {"02-14": 2, "07-07": 3}),
    5: (3, 4, "45", 5, {"02-20": 1, "05-10": 2}),
    6: (3, 4, "28", 7, {"03-22": 4}),
    7: (1, 7, "40", 3, {}),
    8: (2, 5, "1.8", 15, {"05-28": 4}),
    9: (3, 3, "22", 10, {"04-18": 6, "07-21": 5}),
    10: (1, 1, "8.5", 6, {"04-25": 3, "08-01": 2}),
    11: (2, 2, "3.5", 4, {"05-12": 1}),
}
INACTIVE_PRODUCT = 7


def millions(amount: str) -> Decimal:
    return Decimal(amount) * 1_000_000


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    products, inventory, sales = [], [], []
    for product_id, (
        store_id,
        category_id,
        price,
        stock,
        units_by_day,
    ) in PRODUCTS.items():
        products.append(
            {
                "id": product_id,
                "store_id": store_id,
                "category_id": category_id,
                "name": f"product-{product_id}",
                "price": millions(price),
                "status": "inactive" if product_id == INACTIVE_PRODUCT else "active",
            }
        )
        inventory.append(
            {"id": product_id, "product_id": product_id, "quantity": stock}
        )
        for day, units in units_by_day.items():
            sales.append(
                {
                    "id": len(sales) + 1,
                    "product_id": product_id,
                    "sale_date": f"2026-{day}",
                    "quantity_sold": units,
                    "unit_price_at_sale": millions(price),
                }
            )
    return write_exports(
        tmp_path_factory.mktemp("example"),
        stores=[{"id": n, "name": f"store-{n}"} for n in (1, 2, 3)],
        categories=[
            {"id": n, "name": f"category-{n}", "parent_id": parent_id}
            for n, parent_id in CATEGORY_PARENTS.items()
        ],
        products=products,
        inventory=inventory,
        sales_transactions=sales,
    )


@pytest.fixture(scope="module")
def published(spark, source_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    warehouse_full_run(spark, source_dir, warehouse_dir=warehouse.folder)
    return warehouse


def test_inventory_value_per_store(published):
    assert collect_sorted_rows(published.read("store_inventory_value")) == [
        (1, "store-1", 3, 26, millions("1307")),
        (2, "store-2", 4, 69, millions("124.5")),
        (3, "store-3", 3, 22, millions("641")),
    ]


def test_rollup_has_details_subtotals_and_grand_total(published):
    rows = collect_sorted_rows(published.read("inventory_rollup"))
    assert [row[0] for row in rows] == [0] * 8 + [1] * 3 + [2]
    assert rows[-1] == (2, "All stores", "All categories", 10, 117, millions("2072.5"))


def test_large_store_products_excludes_small_stores(published):
    store_products = collect_sorted_rows(
        published.read("large_store_products"), "store_id", "product_id"
    )
    assert store_products == [(2, 3), (2, 4), (2, 8), (2, 11)]


def test_products_above_category_mean(published):
    above_mean_df = published.read("above_category_average")
    assert collect_sorted_rows(
        above_mean_df, "product_id", "avg_price", "percentage_above_avg"
    ) == [
        (5, 36_500_000, Decimal("23.29")),
        (8, 1_525_000, Decimal("18.03")),
    ]


def test_fact_table_contains_all_sales(published):
    totals_df = published.read("fact_sales").selectExpr(
        "count(*)", "sum(quantity_sold)", "sum(total_amount)"
    )
    assert collect_sorted_rows(totals_df) == [(20, 59, millions("1242.45"))]


def test_august_has_one_sale(published):
    assert collect_sorted_rows(published.read("top_products")) == [
        ("product-10", "store-1", 2, millions("17"))
    ]
    assert collect_sorted_rows(published.read("month_summary")) == [
        ("August   ", 1, millions("17"))
    ]


def test_monthly_growth_skips_months_without_sales(published):
    growth_df = published.read("store_monthly_growth").filter("store_name = 'store-1'")
    assert collect_sorted_rows(growth_df, "month", "growth_percent") == [
        (1, None),
        (3, Decimal("-63.14")),
        (4, Decimal("-40.81")),
        (6, Decimal("36.65")),
        (8, Decimal("-84.55")),
    ]


def test_mean_prices_are_whole_numbers(published):
    mean_prices = collect_sorted_rows(published.read("category_average_price"))
    assert ("category-4", 39_333_333, 39_333_333) in mean_prices
    assert ("category-5", 1_387_500, 1_387_500) in mean_prices


def test_sales_per_weekday(published):
    assert dict(
        collect_sorted_rows(
            published.read("weekday_sales"), "day_name", "number_of_sales"
        )
    ) == {
        "Sunday   ": 4,
        "Tuesday  ": 4,
        "Wednesday": 1,
        "Thursday ": 4,
        "Friday   ": 2,
        "Saturday ": 5,
    }


def test_revenue_forecast(published):
    assert collect_sorted_rows(published.read("revenue_forecast")) == [
        ("next_month", 12_294_643)
    ]


def test_final_cumulative_revenue_equals_store_total(published):
    cumulative_df = published.read("store_cumulative_revenue")
    totals_df = cumulative_df.groupBy("store_name").max("cumulative_revenue")
    assert [total for _, total in collect_sorted_rows(totals_df)] == [
        millions(m) for m in ("712.5", "40.95", "489")
    ]


def test_sales_without_baskets_produce_no_pairs(published):
    assert published.read("basket_pairs").isEmpty()


def test_store_lookup_sorts_months_by_name(spark, source_dir, published):
    rows = store_sales_lookup(
        spark, source_dir, warehouse_dir=published.folder
    ).collect()
    months = [row.month_name.strip() for row in rows]
    assert months == ["April", "April", "August", "January", "January", "June", "March"]
