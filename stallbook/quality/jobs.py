"""Data quality jobs that find constraint violations in an export directory before it is loaded.

Rules are derived from the table schemas. Row-level checks return one
``(table_name, rule, row_key)`` per invalid row and column; duplicate messages are counted once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.payloads import is_json
from stallbook.operators.constraints import (
    ViolationType,
    Rule,
    find_duplicate_keys,
    find_foreign_key_violations,
    build_row_rules,
    find_row_violations,
)
from stallbook.operators.joins import union_all
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.tables import (
    CATALOG_EDITS,
    CATEGORIES,
    INVENTORY,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
    STAGING,
    STORES,
)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List feed messages that are missing a required value."""
    return _run_checks(
        Exports(spark, source_dir), _get_feed_rules(ViolationType.MISSING)
    )


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """List feed messages with a negative price or stock level, or a non-positive quantity."""
    return _run_checks(
        Exports(spark, source_dir), _get_feed_rules(ViolationType.TOO_LOW)
    )


def check_allowed(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows whose status is not one of the table's allowed values."""
    rules = {
        table: build_row_rules(table.fields, ViolationType.NOT_ALLOWED)
        for table in (PRODUCT_FEED, PRODUCTS, STAGING)
    }
    return _run_checks(Exports(spark, source_dir), rules)


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """List values that exceed their column's length or range, and invalid JSON payloads."""
    json_rule = Rule(ViolationType.NOT_ALLOWED, "raw_data", ~is_json(F.col("raw_data")))
    return _run_checks(
        Exports(spark, source_dir),
        _get_feed_rules(ViolationType.TOO_LARGE) | {STAGING: [json_rule]},
    )


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List rows whose foreign key references a missing store, category, product or customer."""
    exports = Exports(spark, source_dir)
    child_tables = (CATEGORIES, PRODUCTS, INVENTORY, SALES, PRODUCT_FEED, SALES_FEED)

    def read_keys(table: Table) -> DataFrame:
        foreign_keys = [field.name for field in table.fields if field.refers_to]
        return _deduplicate_violations(
            exports.read(table).select(table.key, *foreign_keys), table
        )

    return union_all(
        find_foreign_key_violations(read_keys(table), table, exports.read)
        for table in child_tables
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """List transaction IDs and SKUs that would be duplicated after loading the feeds.

    A product counts once per SKU, however many messages it appears in. Each listing without a
    product ID counts as a separate product.
    """
    exports = Exports(spark, source_dir)
    deliveries = exports.sales_feed.select("transaction_id", "delivery_id").distinct()
    transactions = deliveries.select("transaction_id").union(exports.sales.select("id"))

    fallback_id = F.when(F.col("product_id").isNull(), F.col("delivery_id"))
    skus = (
        exports.product_feed.select(
            "sku", "product_id", fallback_id.alias("delivery_id")
        )
        .union(exports.products.select("sku", "id", F.lit(None)))
        .distinct()
    )
    return union_all(
        find_duplicate_keys(df, [key]).select(
            F.lit(key).alias("rule"),
            F.col(key).cast("string").alias("key_value"),
            "holders",
        )
        for key, df in (("transaction_id", transactions), ("sku", skus))
    )


def check_double_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate inventory records and basket lines that differ only in their ID.

    Key constraints do not catch these duplicates, so every report counts them. Each duplicate group
    is identified by its lowest ID.
    """
    exports = Exports(spark, source_dir)
    records_by_table = {
        INVENTORY: exports.inventory.dropna(subset="last_updated"),
        SALES: exports.sales.dropna(subset="basket_id"),
    }
    return union_all(
        df.groupBy(*df.drop(table.key).columns)
        .agg(F.min(table.key).alias("first_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
        .select(F.lit(table.name).alias("table_name"), "first_id", "entries")
        for table, df in records_by_table.items()
    )


def _get_feed_rules(violation_type: ViolationType) -> dict[Table, list[Rule]]:
    rules = {
        feed: build_row_rules(feed.fields, violation_type)
        for feed in (PRODUCT_FEED, SALES_FEED, CATALOG_EDITS)
    }
    for edit_kind, target in (("put_store", STORES), ("put_category", CATEGORIES)):
        matches_kind = F.col("edit_kind") == edit_kind
        rules[CATALOG_EDITS] += [
            rule.only_where(matches_kind)
            for rule in build_row_rules([target["name"]], violation_type)
        ]
    return rules


def _run_checks(exports: Exports, rules: Mapping[Table, Sequence[Rule]]) -> DataFrame:
    return union_all(
        _deduplicate_violations(
            find_row_violations(exports.read(table), table, table_rules), table
        )
        for table, table_rules in rules.items()
        if table_rules
    )


def _deduplicate_violations(df: DataFrame, table: Table) -> DataFrame:
    return df if table.unique else df.distinct()
