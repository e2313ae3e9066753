"""Test how the customer feature aggregation is partitioned."""

import re

import pytest

from stallbook.customers.segments import build_customer_features
from stallbook.functions.dates import Period
from stallbook.sources.tables import PRODUCTS, SALES
from tests.support import get_final_plan, make_df, collect_sorted_rows, make_sale


@pytest.mark.parametrize("customers", [50, 200])
def test_partition_count_scales_with_sales_volume(spark, large_plan, customers):
    products = make_df(
        spark, PRODUCTS, [{"id": n, "store_id": n // 2} for n in range(3)]
    )
    sales = [
        make_sale(n, customer_id=n // 3, product_id=n % 3) for n in range(3 * customers)
    ]
    features = build_customer_features(
        make_df(spark, SALES, sales), products, Period.months(2026, 8)
    )
    assert collect_sorted_rows(features) == [
        (n, 30, 3, 2, 5.0) for n in range(customers)
    ]
    (num_partitions,) = re.findall(
        r"partitioning\(customer_id\S+ store_id\S+ (\d+)\)", get_final_plan(features)
    )
    assert len(sales) / int(num_partitions) <= 50
