"""Declared schemas of the shop tables and the raw feeds.

Money is ``decimal(10,2)``, ids are 64-bit, and sale times are wall-clock
timestamps without a zone (``timestamp_ntz``). The stock-movement feed carries
UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

STAFF = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]
)

SALE_HEADERS = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("total_amount", MONEY),
    ]
)

SALE_ITEMS = T.StructType(
    [
        T.StructField("sale_item_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("subtotal", MONEY),
    ]
)

SALE_VOIDS = T.StructType(
    [
        T.StructField("void_id", T.LongType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

STOCK_MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("subtotal", MONEY),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

STOCK_DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CART_LINES = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("subtotal", T.StringType()),
    ]
)

PRODUCT_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

USER_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

# The four tables every report reads, and the raw feeds the batch and
# streaming jobs take in.
SHOP_TABLES = {
    "staff": STAFF,
    "inventory": INVENTORY,
    "sale_headers": SALE_HEADERS,
    "sale_items": SALE_ITEMS,
}
FEEDS = {
    "sale_voids": SALE_VOIDS,
    "stock_movements": STOCK_MOVEMENTS,
    "stock_deliveries": STOCK_DELIVERIES,
    "cart_lines": CART_LINES,
    "product_changes": PRODUCT_CHANGES,
    "user_changes": USER_CHANGES,
}
ALL_TABLES = {**SHOP_TABLES, **FEEDS}

# Staff roles the schema allows.
ROLES = ("Admin", "Cashier")
