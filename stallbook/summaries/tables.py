"""Schemas, unique keys and partitioning for the summary tables."""

from stallbook.functions.money import MONEY_TOTAL
from stallbook.sources.schema import Field, Table

STORE_CATEGORY_INVENTORY = Table(
    "store_category_inventory",
    (
        Field("store_id", "bigint"),
        Field("store_name", "string"),
        Field("category_id", "bigint"),
        Field("category_name", "string"),
        Field("total_products", "bigint"),
        Field("total_stock", "bigint"),
        Field("total_value", MONEY_TOTAL),
    ),
    unique=(("store_id", "category_id"),),
)

MONTHLY_STORE_SALES = Table(
    "monthly_store_sales",
    (
        Field("store_id", "bigint"),
        Field("store_name", "string"),
        Field("sale_month", "date"),
        Field("total_transactions", "bigint"),
        Field("total_items_sold", "bigint"),
        Field("total_revenue", MONEY_TOTAL),
    ),
    unique=(("store_id", "sale_month"),),
    partition_by="sale_month",
)

MONTHLY_STORE_CATEGORY_SALES = Table(
    "monthly_store_category_sales",
    (
        Field("store_name", "string"),
        Field("category_name", "string"),
        Field("year", "int"),
        Field("month_name", "string"),
        Field("total_revenue", MONEY_TOTAL),
        Field("total_items", "bigint"),
        Field("transaction_count", "bigint"),
    ),
    unique=(("store_name", "category_name", "year", "month_name"),),
)

SUMMARIES = (
    STORE_CATEGORY_INVENTORY,
    MONTHLY_STORE_SALES,
    MONTHLY_STORE_CATEGORY_SALES,
)
