"""Full loads, incremental loads and rejected-record reporting for the sales fact table."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.catalog.live import record_sales
from stallbook.catalog.views import category_names, listings, store_names
from stallbook.functions.dates import Period, month_start
from stallbook.functions.money import MONEY_TOTAL, cast_money_or_fail, sale_amount
from stallbook.mart.dimensions import build_product_dimension
from stallbook.mart.tables import (
    CUSTOMER_KEY,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_TIME,
    FACT_SALES,
    natural_key,
)
from stallbook.operators.constraints import require_valid
from stallbook.operators.joins import lookup, join_lookups
from stallbook.operators.keys import LAST_KEY, append_with_surrogate_keys, assign_keys
from stallbook.operators.layout import cluster_by_range
from stallbook.operators.merge import (
    find_new_rows,
    find_new_rows_by_bitmap,
    apply_defaults,
    get_first_per_key,
)
from stallbook.operators.packed_keys import PackedKeys
from stallbook.operators.quarantine import filter_accepted, quarantine
from stallbook.sales.deliveries import validate_deliveries
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.files import DENSE_CODEC
from stallbook.sources.schema import Table
from stallbook.sources.scratch import pinned, scratch_scope
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot

REJECTED_DELIVERIES = "refused_deliveries"

# Table property holding the full load's last sales key. Rows with higher keys were appended.
RELOADED_THROUGH = "reloaded_through"
# Table properties holding the years of the load period. The calendar may cover a wider range.
_FIRST_YEAR = "first_year"
_LAST_YEAR = "last_year"

# Surrogate keys are assigned in storage order, so one shuffle produces both keys and file layout:
# one partition per month, with each file covering a narrow range of stores.
FACT_SORT_COLUMNS = ("sale_month", "store_key", "transaction_id")


def transactions(sales: DataFrame) -> DataFrame:
    """Rename the operational sales id column to match the feed and the fact table."""
    return sales.withColumnRenamed("id", "transaction_id")


def get_period(mart: Snapshot) -> Period:
    """Return the fact table's load period in full years, defaulting to the calendar's range."""
    first_year, last_year = (
        mart.note(FACT_SALES, prop) for prop in (_FIRST_YEAR, _LAST_YEAR)
    )
    if first_year is None:
        first_year, last_year = (
            mart.read(DIM_TIME).agg(F.min("year"), F.max("year")).first()
        )
    return Period(date(first_year, 1, 1), date(last_year, 12, 31))


def set_period(change: WarehouseTransaction, period: Period) -> None:
    change.set_note(FACT_SALES, _FIRST_YEAR, period.first.year)
    change.set_note(FACT_SALES, _LAST_YEAR, period.last.year)


def reload_facts(
    change: WarehouseTransaction, sales: DataFrame, period: Period
) -> None:
    """Overwrite the fact table with the ``transactions`` in ``period`` that match the dimensions.

    Surrogate keys restart at 1. The sales are joined once, and the written table is read once for
    validation.
    """
    table = _get_fact_table(change)
    sales = sales.filter(period.covers("sale_date"))
    with scratch_scope(change.spark):
        joined_df = pinned(_join_dimension_keys(change, sales, sales), DENSE_CODEC)
        keyed_df = assign_keys(joined_df, table.key, FACT_SORT_COLUMNS)
        written_df = change.replace(table, _build_fact_rows(change, keyed_df))
        last_key = joined_df.count()
    require_valid(written_df, table, change.read)
    change.set_note(FACT_SALES, LAST_KEY, last_key)
    change.set_note(FACT_SALES, RELOADED_THROUGH, last_key)
    set_period(change, period)


def append_facts(change: WarehouseTransaction, sales: DataFrame) -> DataFrame:
    """Append new ``transactions`` within the load period, one per id, and return the added rows."""
    table = _get_fact_table(change)
    sales = sales.filter(get_period(change).covers("sale_date"))
    with scratch_scope(change.spark):
        new_sales = find_new_rows_by_bitmap(
            sales, change.read(FACT_SALES), "transaction_id"
        )
        new_facts = pinned(
            _build_fact_rows(change, _join_dimension_keys(change, new_sales, sales)),
            DENSE_CODEC,
        )
        appended_df = append_with_surrogate_keys(
            change, table, new_facts, FACT_SORT_COLUMNS
        )
    require_valid(appended_df, table, change.read)
    return appended_df


def append_deliveries(
    change: WarehouseTransaction, exports: Exports, feed: DataFrame
) -> DataFrame:
    """Append the first valid message for each new transaction, and return the new fact rows.

    The sales are also written to the live sales table so that summaries and rebuilds include them.
    Messages that fail validation or fall outside the mart's products or period are quarantined.
    """
    period = get_period(change)
    years = range(period.first.year, period.last.year + 1)
    valid_products = change.read(DIM_PRODUCT).dropna(subset=["store_id", "category_id"])
    validated_df = pinned(
        validate_deliveries(feed, valid_products.select("product_id"), years)
    )
    deduplicated_df = get_first_per_key(
        filter_accepted(validated_df), "transaction_id", "delivery_id"
    )
    appended_df, *_ = run_concurrently(
        change.spark,
        lambda: append_facts(change, deduplicated_df),
        lambda: record_sales(change, exports, deduplicated_df),
        lambda: quarantine(change, REJECTED_DELIVERIES, validated_df, "delivery_id"),
    )
    return appended_df


def backfill_customers(change: WarehouseTransaction, sales: DataFrame) -> None:
    """Backfill null customer keys in the fact table from the matching ``transactions``.

    All fact rows and their other keys are preserved. Requires customer tracking to be enabled.
    """
    table = FACT_SALES.with_fields(CUSTOMER_KEY)
    key_col = CUSTOMER_KEY.name
    customers = _get_key_mapping(change, DIM_CUSTOMER).withColumnRenamed(
        key_col, "found_key"
    )
    sale_customers = sales.select("transaction_id", "customer_id")
    matched_df = lookup(
        sale_customers, customers, "customer_id", spread_by="transaction_id"
    )
    joined_df = change.read(table).join(matched_df, "transaction_id", "left")
    with scratch_scope(change.spark):
        backfilled_df = pinned(
            table.typed(joined_df.withColumn(key_col, F.coalesce(key_col, "found_key")))
        )
        clustered_df = cluster_by_range(
            backfilled_df, FACT_SORT_COLUMNS[:-1], FACT_SORT_COLUMNS[-1]
        )
        written_df = change.replace_partitions(
            table, clustered_df, change.tables[table.name].partitions
        )
    require_valid(written_df, table, change.read)


def track_customers(
    change: WarehouseTransaction, customers: DataFrame, run_time: datetime
) -> None:
    """Insert new customers into the dimension and add the customer key for future fact loads.

    Existing fact rows are not rewritten, so their customer key reads as null.
    """
    change.create(DIM_CUSTOMER)
    new_customers = find_new_rows(customers, change.read(DIM_CUSTOMER), "customer_id")
    with_defaults = apply_defaults(new_customers, DIM_CUSTOMER, run_time)
    require_valid(
        append_with_surrogate_keys(
            change, DIM_CUSTOMER, with_defaults, ["customer_id"]
        ),
        DIM_CUSTOMER,
    )
    change.add_column(FACT_SALES, CUSTOMER_KEY)


def has_customer_key(mart: Snapshot) -> bool:
    return (
        FACT_SALES in mart and CUSTOMER_KEY.name in mart.tables[FACT_SALES.name].types
    )


def with_natural_keys(
    facts: DataFrame, mart: Snapshot, *dimensions: Table
) -> DataFrame:
    """Add each dimension's natural key to the facts. Null surrogate keys map to null."""
    packed_by_table = {
        table: _build_packed_keys(mart, table, facts.select(table.key))
        for table in dimensions
    }
    key_mappings = {
        table.key: _get_key_mapping(mart, table)
        for table in dimensions
        if not packed_by_table[table]
    }
    result = join_lookups(facts, key_mappings, "left", spread_by="transaction_id")
    for packed_keys in filter(None, packed_by_table.values()):
        result = packed_keys.with_ids(result)
    return result


def rejected_sales(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    categories: DataFrame,
    period: Period,
) -> DataFrame:
    """Return the operational sales a full load excludes, each with its first rejection reason."""
    product_lookup = build_product_dimension(
        listings(products), store_names(stores), category_names(categories)
    )
    product_lookup = product_lookup.select(
        "product_id",
        F.col("store_id").isNotNull().alias("has_store"),
        F.col("category_id").isNotNull().alias("has_category"),
    )
    reason = (
        F.when(F.col("has_store").isNull(), "unknown_product")
        .when(~F.col("has_store"), "unknown_store")
        .when(~period.covers("sale_date"), "outside_calendar")
        .when(~F.col("has_category"), "no_category")
    )
    size_proxy = products.select("id", "store_id", "category_id")
    return (
        lookup(
            sales,
            product_lookup,
            "product_id",
            "left",
            spread_by="id",
            sized_like=size_proxy,
        )
        .select(
            F.col("id").alias("transaction_id"),
            "product_id",
            "sale_date",
            sale_amount().cast(MONEY_TOTAL).alias("amount"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def _get_fact_table(mart: Snapshot) -> Table:
    return (
        FACT_SALES.with_fields(CUSTOMER_KEY) if has_customer_key(mart) else FACT_SALES
    )


def _join_dimension_keys(
    mart: Snapshot, sales: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Look up surrogate keys for transactions, dropping rows unmatched in a required dimension.

    Store and category keys are resolved per product, so a single join adds all three keys to a
    sale. That join widens the rows, so it runs after the customer lookup.
    """
    products = mart.read(DIM_PRODUCT).select(
        "product_id", "product_key", "store_id", "category_id"
    )
    key_mappings = {
        natural_key(table): _get_key_mapping(mart, table)
        for table in (DIM_CATEGORY, DIM_STORE)
    }
    product_keys = join_lookups(products, key_mappings, spread_by="product_id").drop(
        *key_mappings
    )
    lookup_keys = partial(lookup, spread_by="transaction_id", keys_like=keys_like)
    output_cols = ["transaction_id", "basket_id", "quantity_sold", "unit_price_at_sale"]

    df = sales.join(_get_date_keys(mart), "sale_date", "left_semi")
    if has_customer_key(mart):
        if packed_keys := _build_packed_keys(
            mart, DIM_CUSTOMER, keys_like.select("customer_id")
        ):
            df = packed_keys.with_keys(df)
        else:
            df = lookup_keys(
                df, _get_key_mapping(mart, DIM_CUSTOMER), "customer_id", "left"
            )
        output_cols.insert(0, CUSTOMER_KEY.name)
    return lookup_keys(df, product_keys, "product_id", sized_like=products).select(
        *output_cols,
        *product_keys.drop("product_id").columns,
        month_start("sale_date").alias("sale_month"),
        "sale_date",
    )


def _build_fact_rows(mart: Snapshot, sales: DataFrame) -> DataFrame:
    """Add derived columns to the output of ``_join_dimension_keys``, preserving row order.

    These columns are added last to keep them out of the full load's shuffles.
    """
    amounts = {
        "total_amount": cast_money_or_fail(sale_amount()),
        "discount_amount": F.lit(FACT_SALES["discount_amount"].default),
    }
    with_date_key = sales.join(_get_date_keys(mart), "sale_date")
    return with_date_key.withColumns(amounts).withColumnRenamed(
        "unit_price_at_sale", "unit_price"
    )


def _get_date_keys(mart: Snapshot) -> DataFrame:
    """Return a broadcast ``sale_date`` key lookup. The calendar is small at any sales volume."""
    return F.broadcast(
        _get_key_mapping(mart, DIM_TIME).withColumnRenamed("full_date", "sale_date")
    )


def _build_packed_keys(
    mart: Snapshot, dimension: Table, probe_keys: DataFrame
) -> PackedKeys | None:
    key_mapping = _get_key_mapping(mart, dimension)
    return PackedKeys.if_useful(
        probe_keys, key_mapping, natural_key(dimension), dimension.key
    )


def _get_key_mapping(mart: Snapshot, dimension: Table) -> DataFrame:
    return mart.read(dimension).select(dimension.key, natural_key(dimension))
