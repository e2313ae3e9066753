"""Schemas of the shop's exported tables: operational data, change feeds and monitoring samples."""

from dataclasses import replace

from stallbook.functions.money import MONEY, MONEY_LIMIT
from stallbook.sources.schema import Field, ForeignKey, Table

# The statuses that the shop database allows for products and for staged payloads.
PRODUCT_STATUSES = ("active", "inactive", "out_of_stock")
STAGING_STATUSES = ("pending", "processing", "success", "failed")

_ID = Field("id", "bigint", required=True)
_CREATED_AT = Field("created_at", "timestamp_ntz", defaults_to_run_time=True)
_UPDATED_AT = Field("updated_at", "timestamp_ntz", defaults_to_run_time=True)

STORES = Table(
    "stores",
    (
        _ID,
        Field("name", "string", required=True, max_length=255),
        Field("owner_id", "bigint"),
        Field("address", "string"),
        Field("phone", "string", max_length=20),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    unique=(("id",),),
)

CATEGORIES = Table(
    "categories",
    (
        _ID,
        Field("name", "string", required=True, max_length=100),
        Field(
            "parent_id",
            "bigint",
            refers_to=ForeignKey("categories", "id", cascade=True),
        ),
        Field("level", "int", default=1),
        _CREATED_AT,
    ),
    unique=(("id",),),
)

PRODUCTS = Table(
    "products",
    (
        _ID,
        Field(
            "store_id",
            "bigint",
            required=True,
            refers_to=ForeignKey("stores", "id", cascade=True),
        ),
        Field("category_id", "bigint", refers_to=ForeignKey("categories", "id")),
        Field("name", "string", required=True, max_length=255),
        Field("description", "string"),
        Field("price", MONEY, required=True, minimum=0),
        Field("stock_quantity", "int", minimum=0, default=0),
        Field(
            "status",
            "string",
            max_length=20,
            allowed=PRODUCT_STATUSES,
            default="active",
        ),
        Field("sku", "string", max_length=50),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    unique=(("id",), ("sku",)),
)

_PRODUCT_ID = Field(
    "product_id",
    "bigint",
    required=True,
    refers_to=ForeignKey("products", "id", cascade=True),
)

INVENTORY = Table(
    "inventory",
    (
        _ID,
        _PRODUCT_ID,
        Field("quantity", "int", required=True, minimum=0),
        Field("warehouse_location", "string", max_length=100),
        Field("last_updated", "timestamp_ntz", defaults_to_run_time=True),
        Field("note", "string"),
    ),
    unique=(("id",),),
)

STAGING = Table(
    "staging_raw_imports",
    (
        _ID,
        Field("source_system", "string", max_length=50),
        Field("raw_data", "string", required=True),
        Field(
            "status",
            "string",
            max_length=20,
            allowed=STAGING_STATUSES,
            default="pending",
        ),
        Field("error_message", "string"),
        Field("imported_at", "timestamp_ntz", defaults_to_run_time=True),
        Field("processed_at", "timestamp_ntz"),
    ),
    unique=(("id",),),
)

SALES = Table(
    "sales_transactions",
    (
        _ID,
        _PRODUCT_ID,
        Field("sale_date", "date", required=True),
        Field("quantity_sold", "int", required=True, minimum=1),
        Field("unit_price_at_sale", MONEY, required=True, minimum=0),
        Field("basket_id", "bigint"),
        Field(
            "customer_id",
            "bigint",
            refers_to=ForeignKey("customer_accounts", "customer_id"),
        ),
    ),
    unique=(("id",),),
)

CUSTOMERS = Table(
    "customer_accounts",
    (
        Field("customer_id", "bigint", required=True),
        Field("full_name", "string", max_length=255),
        Field("email", "string", max_length=255),
        Field("city", "string", max_length=100),
        Field("registration_date", "date"),
        Field("age_group", "string", max_length=20),
    ),
    unique=(("customer_id",),),
)

# In dependency order: every table comes after the tables it references.
OPERATIONAL_TABLES = (STORES, CATEGORIES, PRODUCTS, INVENTORY, STAGING, SALES)

# Feeds hold raw messages. Their fields carry the constraints of the target columns, which feed
# rows may violate. Rows with the same delivery id are duplicates of one message.
DELIVERY_ID = Field("delivery_id", "bigint", required=True)
_RECEIVED_AT = Field("received_at", "timestamp_ntz", required=True)


def _to_feed_price_field(price_field: Field) -> Field:
    return replace(price_field, type="decimal(18,2)", magnitude_below=MONEY_LIMIT)


SALES_FEED = Table(
    "sales_feed",
    (
        DELIVERY_ID,
        Field("transaction_id", "bigint", required=True),
        SALES["product_id"],
        SALES["sale_date"],
        SALES["quantity_sold"],
        _to_feed_price_field(SALES["unit_price_at_sale"]),
        SALES["basket_id"],
        SALES["customer_id"],
        _RECEIVED_AT,
    ),
)

PRODUCT_FEED = Table(
    "product_feed",
    (
        DELIVERY_ID,
        Field("product_id", "bigint"),
        PRODUCTS["store_id"],
        PRODUCTS["category_id"],
        PRODUCTS["name"],
        _to_feed_price_field(PRODUCTS["price"]),
        PRODUCTS["stock_quantity"],
        PRODUCTS["status"],
        PRODUCTS["sku"],
        _CREATED_AT,
        _RECEIVED_AT,
    ),
)

# ``edit_kind`` determines whether the store or category constraints apply to ``name``.
CATALOG_EDITS = Table(
    "catalog_edits",
    (
        DELIVERY_ID,
        Field("edit_kind", "string"),
        Field("store_id", "bigint"),
        Field("category_id", "bigint"),
        Field("name", "string"),
        STORES["address"],
        STORES["phone"],
        Field("parent_id", "bigint"),
        CATEGORIES["level"],
        _CREATED_AT,
        _RECEIVED_AT,
    ),
)

INDEX_USAGE = Table(
    "index_usage",
    (
        Field("database_name", "string", required=True),
        Field("schemaname", "string", required=True),
        Field("relname", "string", required=True),
        Field("indexrelname", "string", required=True),
        Field("idx_scan", "bigint", required=True),
        Field("size_bytes", "bigint"),
    ),
)

SESSION_ACTIVITY = Table(
    "session_activity",
    (
        Field("pid", "bigint", required=True),
        Field("database_name", "string"),
        Field("usename", "string"),
        Field("application_name", "string"),
        Field("client_addr", "string"),
        Field("state", "string"),
        Field("query_text", "string"),
        Field("query_start", "timestamp_ntz"),
        Field("sampled_at", "timestamp_ntz", required=True),
    ),
)

CUSTOMER_FEED = Table("customer_feed", (DELIVERY_ID, *CUSTOMERS.fields, _RECEIVED_AT))

EXPORTED_TABLES = (
    *OPERATIONAL_TABLES,
    CUSTOMERS,
    SALES_FEED,
    PRODUCT_FEED,
    CATALOG_EDITS,
    CUSTOMER_FEED,
    INDEX_USAGE,
    SESSION_ACTIVITY,
)
