"""Live dashboard metrics. Each step pre-aggregates its micro-batch and merges it into a table.

The merges are commutative and associative, so batch sizes and arrival order do not matter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.stock import MOVING_AVERAGE_RECORDS
from stallbook.functions.money import MONEY_TOTAL
from stallbook.operators.accumulate import upsert_increments
from stallbook.operators.joins import sum_amounts
from stallbook.operators.layout import repartition_for_write
from stallbook.operators.windows import get_top_k_per_group
from stallbook.sales.star import SalesStar
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot
from stallbook.summaries import definitions
from stallbook.summaries.tables import MONTHLY_STORE_SALES

LIVE_STORE_SALES = MONTHLY_STORE_SALES.named("live_monthly_store_sales")

# Holds a product's partial totals from each batch since the last compaction; readers sum them.
LIVE_PRODUCT_SALES = Table(
    "live_monthly_product_sales",
    (
        Field("sale_month", "date"),
        Field("product_name", "string"),
        Field("store_name", "string"),
        Field("total_sold", "bigint"),
        Field("total_revenue", MONEY_TOTAL),
    ),
    partition_by="sale_month",
)

LIVE_TOP_PRODUCTS = Table(
    "live_top_products",
    (
        LIVE_PRODUCT_SALES["sale_month"],
        Field("sales_rank", "int"),
        *LIVE_PRODUCT_SALES.fields[1:],
    ),
)

# ``latest`` holds a product's most recent records, which is enough state to handle late arrivals.
LIVE_STOCK = Table(
    "live_stock",
    (
        Field("product_id", "bigint"),
        Field("records", "bigint"),
        Field(
            "latest",
            "array<struct<undated:boolean,last_updated:timestamp_ntz,id:bigint,quantity:int>>",
        ),
    ),
)
_ROWS_AT_LAST_COMPACTION = "rows_when_last_merged"
_TOP_K_KEY = "list_length"


def add_store_sales(
    change: WarehouseTransaction,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> None:
    """Add a batch of sales to the totals per store and month."""
    increments = definitions.monthly_store_sales(sales, products, stores)
    upsert_increments(
        change,
        LIVE_STORE_SALES,
        increments,
        definitions.MONTHLY_STORE_MEASURES.values(),
    )


def add_product_sales(change: WarehouseTransaction, batch: SalesStar, k: int) -> None:
    """Append a batch's totals per product and incrementally update the monthly top ``k``.

    Units sold only increase, so the only candidates for a month are its previous top ``k`` and
    the products in the batch.
    """
    group_cols = LIVE_PRODUCT_SALES.columns[:3]
    measure_cols = LIVE_PRODUCT_SALES.columns[3:]
    totals = batch.totals(*group_cols).withColumnsRenamed(
        dict(zip(("units", "revenue"), measure_cols))
    )
    appended = change.append(
        LIVE_PRODUCT_SALES, repartition_for_write(totals, "sale_month")
    )

    candidates = change.read(LIVE_PRODUCT_SALES)
    unchanged = LIVE_TOP_PRODUCTS.empty(change.spark)
    if LIVE_TOP_PRODUCTS in change and change.note(LIVE_TOP_PRODUCTS, _TOP_K_KEY) == k:
        is_affected_month = F.col("sale_month").isin(
            appended.agg(F.collect_set("sale_month")).first()[0]
        )
        previous_top_k = change.read(LIVE_TOP_PRODUCTS)
        candidate_keys = pinned(
            previous_top_k.select(group_cols).union(appended.select(group_cols))
        )
        candidates = candidates.filter(is_affected_month).join(
            candidate_keys, group_cols, "left_semi"
        )
        unchanged = previous_top_k.filter(~is_affected_month)
    order_by = [F.desc("total_sold"), "product_name", "store_name"]
    ranking = get_top_k_per_group(
        sum_amounts(candidates, measure_cols), ["sale_month"], order_by, k, "sales_rank"
    )
    change.replace(LIVE_TOP_PRODUCTS, ranking.unionByName(unchanged))
    change.set_note(LIVE_TOP_PRODUCTS, _TOP_K_KEY, k)
    _compact_if_doubled(
        change,
        LIVE_PRODUCT_SALES,
        lambda df: repartition_for_write(sum_amounts(df, measure_cols), "sale_month"),
    )


def add_stock_records(change: WarehouseTransaction, inventory: DataFrame) -> None:
    """Append a batch's record count and latest records per product, to be merged on read."""
    is_undated = F.col("last_updated").isNull().alias("undated")
    records = inventory.select(
        "product_id",
        F.struct(is_undated, "last_updated", "id", "quantity").alias("record"),
    )
    latest = (
        get_top_k_per_group(
            records, ["product_id"], [F.desc("record")], MOVING_AVERAGE_RECORDS, "age"
        )
        .groupBy("product_id")
        .agg(F.collect_list("record").alias("latest"))
    )
    counts = inventory.groupBy("product_id").agg(F.count("*").alias("records"))
    change.append(LIVE_STOCK, counts.join(latest, "product_id"))
    _compact_if_doubled(change, LIVE_STOCK, _merge_stock_by_product)


def stock_trend(snapshot: Snapshot) -> DataFrame:
    """Return each product's record count, latest quantity and moving average quantity."""
    latest = F.col("latest")
    total = F.aggregate(
        latest["quantity"], F.lit(0.0), lambda acc, quantity: acc + quantity
    )
    return _merge_stock_by_product(snapshot.read(LIVE_STOCK)).select(
        "product_id",
        "records",
        latest[0]["quantity"].alias("latest_quantity"),
        latest[0]["last_updated"].alias("last_updated"),
        (total / F.size(latest)).alias("moving_avg_3steps"),
    )


def _compact_if_doubled(
    change: WarehouseTransaction,
    table: Table,
    compact: Callable[[DataFrame], DataFrame],
) -> None:
    """Compact a table once it more than doubles, so amortized cost scales with batch size."""
    existing = change.read(table)
    baseline_count = change.note(table, _ROWS_AT_LAST_COMPACTION)
    if baseline_count is None:
        change.set_note(table, _ROWS_AT_LAST_COMPACTION, existing.count())
    elif existing.count() > 2 * baseline_count:
        change.set_note(
            table,
            _ROWS_AT_LAST_COMPACTION,
            change.replace(table, compact(existing)).count(),
        )


def _merge_stock_by_product(stock: DataFrame) -> DataFrame:
    newest_first = F.sort_array(F.flatten(F.collect_list("latest")), asc=False)
    return stock.groupBy("product_id").agg(
        F.sum("records").alias("records"),
        F.slice(newest_first, 1, MOVING_AVERAGE_RECORDS).alias("latest"),
    )
