"""Star schema table definitions. The first column of each table is its surrogate key."""

from stallbook.functions.money import MONEY
from stallbook.sources.schema import Field, ForeignKey, Table
from stallbook.sources.tables import CATEGORIES, CUSTOMERS

DIM_TIME = Table(
    "dim_time",
    (
        Field("time_key", "bigint", required=True),
        Field("full_date", "date", required=True),
        Field("year", "int"),
        Field("quarter", "int"),
        Field("month", "int"),
        Field("month_name", "string"),
        Field("day", "int"),
        Field("day_of_week", "int"),
        Field("day_name", "string"),
        Field("is_weekend", "boolean"),
    ),
    unique=(("time_key",), ("full_date",)),
)

DIM_STORE = Table(
    "dim_store",
    (
        Field("store_key", "bigint", required=True),
        Field("store_id", "bigint"),
        Field("store_name", "string", required=True),
        Field("address", "string"),
        Field("phone", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
    unique=(("store_key",), ("store_id",)),
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        Field("category_key", "bigint", required=True),
        Field("category_id", "bigint"),
        Field("category_name", "string", required=True),
        Field("parent_category_name", "string"),
        Field("level", "int"),
    ),
    unique=(("category_key",), ("category_id",)),
)

# Category hierarchy with parent IDs, reflecting all edits applied to the category dimension.
CATEGORY_TREE = CATEGORIES.named("dim_category_tree")

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint", required=True),
        Field("product_id", "bigint"),
        Field("product_name", "string", required=True),
        Field("category_name", "string"),
        Field("store_name", "string"),
        Field("store_id", "bigint"),
        Field("category_id", "bigint"),
        Field("price", MONEY, minimum=0),
        Field("status", "string"),
        Field("created_at", "timestamp_ntz"),
    ),
    unique=(("product_key",), ("product_id",)),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint", required=True),
        *(Field(field.name, field.type) for field in CUSTOMERS.fields),
        Field("etl_created_at", "timestamp_ntz", defaults_to_run_time=True),
    ),
    unique=(("customer_key",), ("customer_id",)),
)


def natural_key(dimension: Table) -> str:
    """Return the dimension's natural key column, which directly follows the surrogate key."""
    return dimension.columns[1]


def _foreign_key_field(dimension: Table) -> Field:
    return Field(
        dimension.key, "bigint", refers_to=ForeignKey(dimension.name, dimension.key)
    )


FACT_SALES = Table(
    "fact_sales",
    (
        Field("sales_key", "bigint", required=True),
        _foreign_key_field(DIM_PRODUCT),
        _foreign_key_field(DIM_STORE),
        _foreign_key_field(DIM_TIME),
        _foreign_key_field(DIM_CATEGORY),
        Field("quantity_sold", "int", required=True, minimum=1),
        Field("unit_price", MONEY, required=True, minimum=0),
        Field("total_amount", MONEY, required=True, minimum=0),
        Field("discount_amount", MONEY, default=0),
        Field("transaction_id", "bigint"),
        Field("sale_date", "date", required=True),
        Field("basket_id", "bigint"),
        Field("sale_month", "date"),
    ),
    unique=(("sales_key",), ("transaction_id",)),
    partition_by="sale_month",
)

# Added to the fact table when customer tracking is enabled; see ``facts.track_customers``.
CUSTOMER_KEY = _foreign_key_field(DIM_CUSTOMER)

MART_TABLES = (DIM_TIME, DIM_STORE, DIM_CATEGORY, DIM_PRODUCT, FACT_SALES)
