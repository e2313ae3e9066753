"""Parse and validate offers from staged payloads. A malformed payload only affects its own row."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_ntz_literal
from stallbook.functions.money import MONEY, MONEY_LIMIT, clamp_to_zero
from stallbook.functions.payloads import (
    restore_number_literals,
    has_key,
    parse_json_fields,
    json_string_or_null,
    parse_integer,
)
from stallbook.operators.joins import lookup
from stallbook.operators.quarantine import REJECT_REASON, filter_accepted
from stallbook.sources.tables import PRODUCTS

# The top-level keys of a payload.
OFFER_KEYS = ("product_name", "price", "stock", "category")


def is_pending() -> Column:
    return F.col("status") == "pending"


def parse_pending_imports(staging: DataFrame) -> DataFrame:
    """Extract the name and price from each pending payload; unparseable values become null."""
    return _with_parsed_offer(staging.filter(is_pending())).select(
        "id",
        "source_system",
        _parse_name().alias("extracted_name"),
        _parse_price().alias("extracted_price"),
        "imported_at",
    )


def validate_pending_offers(staging: DataFrame) -> DataFrame:
    """Return pending rows with the parsed ``offer`` and a ``REJECT_REASON`` if parsing fails."""
    return _with_parsed_offer(staging.filter(is_pending())).withColumn(
        REJECT_REASON, _reject_reason()
    )


def clean_offers(validated: DataFrame) -> DataFrame:
    """Cast the offers accepted by ``validate_pending_offers`` and clamp negative numbers to 0."""
    return filter_accepted(validated).select(
        "id",
        _parse_name().alias("product_name"),
        _parse_price().alias("raw_price"),
        _parse_stock().alias("raw_stock"),
        clamp_to_zero(_parse_price()).alias("cleaned_price"),
        clamp_to_zero(_parse_stock()).alias("cleaned_stock"),
    )


def quality_by_source(validated: DataFrame) -> DataFrame:
    """Count total, unparseable and corrected ``validate_pending_offers`` rows per source system."""
    has_negatives = F.col(REJECT_REASON).isNull() & (
        (_parse_price() < 0) | (_parse_stock() < 0)
    )
    return validated.groupBy("source_system").agg(
        F.count("*").alias("offers"),
        F.count(REJECT_REASON).alias("unreadable"),
        F.count_if(has_negatives).alias("corrected"),
        F.max("imported_at").alias("last_imported_at"),
    )


def mark_processed(staging: DataFrame, run_time: datetime) -> DataFrame:
    """Return all staging rows, marking pending ones ``success`` or ``failed`` with a reason."""
    pending = is_pending()
    updates = {
        "status": F.when(F.col(REJECT_REASON).isNull(), "success").otherwise("failed"),
        "error_message": F.col(REJECT_REASON),
        "processed_at": timestamp_ntz_literal(run_time),
    }
    return (
        _with_parsed_offer(staging, only_where=pending)
        .withColumn(REJECT_REASON, _reject_reason())
        .withColumns(
            {
                name: F.when(pending, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .select(staging.columns)
    )


def validate_product_offers(staging: DataFrame) -> DataFrame:
    """Run ``validate_pending_offers`` and also check name and price against the product schema."""
    name = json_string_or_null(
        F.col("raw_data"), "product_name", F.col("offer.product_name")
    )
    is_valid_name = F.length(name) <= PRODUCTS["name"].max_length
    is_valid_price = (_parse_price() > -MONEY_LIMIT) & (_parse_price() < MONEY_LIMIT)
    reason = F.when(~is_valid_name.eqNullSafe(True), "bad_name").when(
        ~is_valid_price.eqNullSafe(True), "bad_price"
    )
    return validate_pending_offers(staging).withColumn(
        REJECT_REASON, F.coalesce(REJECT_REASON, reason)
    )


def to_product_rows(validated: DataFrame, categories: DataFrame) -> DataFrame:
    """Convert offers accepted by ``validate_product_offers`` to product rows with no store.

    If several categories match the offer's category name, the lowest id is used.
    """
    payload = F.col("raw_data")
    is_stock_missing = F.col("offer.stock").isNull() & ~has_key(payload, "stock")
    default_stock = PRODUCTS["stock_quantity"].default
    stock = F.when(is_stock_missing, default_stock).otherwise(
        clamp_to_zero(_parse_stock())
    )
    offers = filter_accepted(validated).select(
        F.col("id").alias("import_id"),
        F.col("offer.product_name").alias("name"),
        clamp_to_zero(_parse_price()).cast(MONEY).alias("price"),
        stock.alias("stock_quantity"),
        json_string_or_null(payload, "category", F.col("offer.category")).alias(
            "category"
        ),
    )
    category_lookup = categories.groupBy(F.col("name").alias("category")).agg(
        F.min("id").alias("category_id")
    )
    return (
        lookup(offers, category_lookup, "category", "left", spread_by="import_id")
        .drop("category")
        .withColumn("status", F.lit(PRODUCTS["status"].default))
    )


def _with_parsed_offer(
    staging: DataFrame, only_where: Column | None = None
) -> DataFrame:
    """Add an ``offer`` struct of string fields, null if the payload is not a JSON object."""
    offer = parse_json_fields(F.col("raw_data"), OFFER_KEYS)
    if only_where is not None:
        offer = F.when(only_where, offer)
    # Explode to avoid reparsing: Spark inlines projections into each filter, but not generators.
    return staging.withColumn("offer", F.explode_outer(F.array(offer)))


def _parse_name() -> Column:
    return restore_number_literals(
        F.col("raw_data"), "product_name", F.col("offer.product_name")
    )


def _parse_price() -> Column:
    return parse_integer(F.col("offer.price"), "bigint")


def _parse_stock() -> Column:
    return parse_integer(F.col("offer.stock"), "int")


def _reject_reason() -> Column:
    return (
        F.when(F.col("offer").isNull(), "not_object")
        .when(F.col("offer.price").isNotNull() & _parse_price().isNull(), "bad_price")
        .when(F.col("offer.stock").isNotNull() & _parse_stock().isNull(), "bad_stock")
    )
