"""Generate a small retail dataset with frequent edge cases.

Values are sampled from short lists, so duplicate names, ties, nulls, orphaned foreign keys, skewed
keys and duplicate messages occur together. All data is synthetic, including the deliberately
malformed payloads and the email addresses.
"""

import random

LARGE_ID = 2**40

NAMES = ["Elm", "elm", "Elm ", "Café", "Café", "All stores", "گل‌فروشی", '"A", 🎁', ""]
PRICES = ["0.00", "0.01", "1.00", "2.50", "2.50", "10.00", "999.99", "75000000.00"]
TIMES = [
    None,
    "2025-03-30T02:30:00",
    "2026-01-01T00:00:00",
    "2026-01-01T00:00:00.000001",
]
STATUSES = ["active"] * 5 + ["inactive", "out_of_stock", None]
DAYS = [
    "2024-02-29",
    "2025-12-31",
    "2026-01-01",
    "2026-02-28",
    "2026-05-31",
    "2026-06-01",
    "2026-06-30",
    "2026-07-01",
    "2026-08-01",
    "2026-08-02",
    "2026-08-31",
    "2026-09-01",
    "2026-12-31",
    "2027-01-01",
]

STORE_IDS = [*range(1, 13), LARGE_ID]
# Two trees (one ten levels deep), a cycle with a child node, a self-reference and a missing parent.
PARENTS = {
    1: None,
    **{child: child - 1 for child in range(2, 11)},
    20: None,
    21: 20,
    22: 20,
    30: 32,
    31: 30,
    32: 31,
    33: 32,
    40: 40,
    50: 999,
    51: 50,
}
PRODUCT_IDS = [*range(100, 170), LARGE_ID + 1]

JSON_NUMBERS = [
    *["5", "120", "0"] * 4,
    "-7",
    '" +12 "',
    '"007"',
    "null",
    "12.0",
    "1e2",
    '"n/a"',
    '""',
    '"۱۲"',
    "true",
    "2147483648",
    "9999999999999",
    "-10000000000000",
    "9223372036854775808",
]
JSON_NAMES = [
    '"Kettle"',
    '" padded "',
    '"40999"',
    "40999",
    "null",
    r'"گ \"x\"\n"',
    f'"{"n" * 256}"',
]
MALFORMED_PAYLOADS = [
    "",
    "{",
    "[]",
    '"text"',
    "null",
    "7",
    '{"price": 1} x',
    '{"price": 1',
    "a;b",
    "{}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    pick = random.Random(seed).choice

    def pick_store_id():
        return pick([1] * 8 + STORE_IDS[:-2] + [LARGE_ID, 404])

    def pick_category_id():
        return pick([1, 1, 1, 4, 10, 21, 31, 33, 40, None, 404])

    def pick_product_id():
        return pick([100] * 30 + PRODUCT_IDS[:45] + [LARGE_ID + 1, 404, 900, 901])

    def generate_payload():
        fields = [
            f'"{key}": {pick(values)}'
            for key, values in [
                ("product_name", JSON_NAMES),
                ("price", JSON_NUMBERS),
                ("stock", JSON_NUMBERS),
                ("category", ['"Elm"', '"elm"', '"nowhere"', "3"]),
                (pick(["price", "Price", "extra"]), [*JSON_NUMBERS, '{"price": [1]}']),
            ]
            if pick(range(6))
        ]
        return (
            pick(MALFORMED_PAYLOADS)
            if pick(range(8)) == 0
            else "{" + ",\r\n ".join(fields) + "}"
        )

    def generate_feed(count, make_message):
        rows = [
            {"delivery_id": n, "received_at": pick(TIMES[1:]), **make_message()}
            for n in range(count)
        ]
        return rows + [pick(rows) for _ in range(count // 5)]

    return {
        "stores": [
            {
                "id": n,
                "name": pick(NAMES),
                "phone": pick([None, "1"]),
                "created_at": pick(TIMES),
            }
            for n in STORE_IDS
        ],
        "categories": [
            {
                "id": n,
                "name": pick(NAMES),
                "parent_id": parent,
                "level": pick([None, 1, 2, n]),
            }
            for n, parent in PARENTS.items()
        ],
        "products": [
            {
                "id": n,
                "store_id": 1 if n == 100 else pick_store_id(),
                "category_id": 4 if n == 100 else pick_category_id(),
                "name": pick([*NAMES, f"item {n}"]),
                "price": pick(PRICES),
                "stock_quantity": pick([None, 0, 9]),
                "status": pick(STATUSES),
                "sku": pick([None, f"S{n}"]),
                "created_at": pick(TIMES),
            }
            for n in PRODUCT_IDS
        ],
        "inventory": [
            {
                "id": n,
                "product_id": pick_product_id(),
                "quantity": pick([0, 1, 2, 7, 2**31 - 1]),
                "last_updated": pick(TIMES),
            }
            for n in range(150)
        ],
        "staging_raw_imports": [
            {
                "id": n,
                "source_system": pick([None, "sheet_upload", "partner_api"]),
                "raw_data": generate_payload(),
                "status": pick(["pending"] * 6 + ["failed", "success", None]),
                "error_message": pick([None, "earlier error"]),
                "imported_at": pick(TIMES),
                "processed_at": pick(TIMES),
            }
            for n in range(250)
        ],
        "sales_transactions": [
            {
                "id": n,
                "product_id": pick_product_id(),
                "sale_date": pick(DAYS),
                "quantity_sold": pick([1, 1, 2, 3, 500]),
                "unit_price_at_sale": pick(PRICES),
                "basket_id": pick([None] * 10 + [1] * 30 + list(range(2, 60))),
                "customer_id": pick([None] * 10 + [1] * 20 + list(range(2, 45))),
            }
            for n in range(500)
        ],
        "customer_accounts": [
            {
                "customer_id": n,
                "email": pick([None, "shared@example.com"]),
                "city": pick([None, "Port"]),
                "registration_date": pick([None, *DAYS]),
            }
            for n in range(1, 40)
        ],
        "sales_feed": generate_feed(
            200,
            lambda: {
                "transaction_id": pick([None, *range(480, 540)]),
                "product_id": pick([pick_product_id()] * 9 + [None]),
                "sale_date": pick([None, *DAYS]),
                "quantity_sold": pick([None, -1, 0, *[1, 2] * 5]),
                "unit_price_at_sale": pick(
                    [None, "-0.01", "5000000000000.00", "1e13", *PRICES]
                ),
                "customer_id": pick([None, 1, 404]),
            },
        ),
        "product_feed": generate_feed(
            250,
            lambda: {
                "product_id": pick([None, pick_product_id(), pick([900, 901, 902])]),
                "store_id": pick([None, 70, *[pick_store_id()] * 8]),
                "category_id": pick([70, *[pick_category_id()] * 5]),
                "name": pick([None, "🎁" * 255, "🎁" * 256, *NAMES]),
                "price": pick([None, "-0.01", "1e13", "-1e13", *PRICES * 3]),
                "stock_quantity": pick([None, -1, *range(8)]),
                "status": pick(["Active", "x" * 21, *STATUSES * 2]),
                "sku": pick(
                    [None, None, "S101", "S102", "new", "NEW", "other", "s" * 51]
                ),
                "created_at": pick(TIMES),
            },
        ),
        "catalog_edits": generate_feed(
            70,
            lambda: {
                "edit_kind": pick(
                    ["put_store", "put_category", "delete_category"] * 5
                    + ["delete_store", None]
                ),
                "store_id": pick([None, 70, 71, *STORE_IDS[:8]]),
                "category_id": pick([None, 70, 70, 1, 9, 20, 22, 30, 40, 50, 51]),
                "name": pick([None, "n" * 101, "n" * 256, *NAMES]),
                "address": pick([None, "1 Quay\nPort"]),
                "phone": pick([None, "2", "3", "0" * 21]),
                "parent_id": pick([None, 1, 70, 404]),
                "level": pick([None, 7]),
                "created_at": pick(TIMES),
            },
        ),
        "index_usage": [
            {
                "database_name": pick(["a", "b"]),
                "schemaname": pick(["public", "public", "Public"]),
                "relname": "t",
                "indexrelname": f"i{pick(range(30))}",
                "idx_scan": pick([0, 0, 5]),
                "size_bytes": pick(
                    [None, 0, 10239, 10240, 10752, 10485247, 10485248, 2**50]
                ),
            }
            for _ in range(60)
        ],
        "session_activity": [
            {
                "pid": pick([1, 2]),
                "database_name": pick([None, "a"]),
                "state": pick(["active", "active", "active", "idle", None]),
                "query_text": pick(
                    [None, "x pg-stat activity", "PG_STAT_ACTIVITY", *"abcdef"]
                ),
                "query_start": pick(
                    [None, "2026-09-01T00:00:00", "2026-09-01T00:00:01"]
                ),
                "sampled_at": f"2026-09-01T00:00:{pick(['00.100000', '00.100001', '30'])}",
            }
            for _ in range(200)
        ],
        "customer_feed": generate_feed(
            40,
            lambda: {
                "customer_id": pick([None, -1, 1, 2, 3, 404, 405]),
                "full_name": pick([None, "🎁" * 255, "🎁" * 256, *NAMES]),
                "email": pick([None, "a@shop.test"]),
                "city": pick([None, "Port", "port", "Port ", "c" * 101]),
                "registration_date": pick([None, *DAYS]),
                "age_group": pick([None, "50+", "any", "any", "a" * 21]),
            },
        ),
    }
