"""Declared schemas of the seven raw shop tables.

Files are always read with these schemas, never with inference: inference turns
the cart map into a struct with one field per product id and leaves timestamps
as strings.  Money arrives as floating point and is turned into exact cents by
``shopwise.functions.money`` where a job needs it.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, MapType, StringType, StructField,
                               StructType, TimestampNTZType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CATEGORIES = _s(
    ("category_id", StringType()),
    ("name", StringType()),
    ("subcategories", ArrayType(_s(
        ("subcategory_id", StringType()),
        ("name", StringType()),
        ("profit_margin", DoubleType())))),
)

PRODUCTS = _s(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category_id", StringType()),
    ("base_price", DoubleType()),
    ("current_stock", IntegerType()),
    ("is_active", BooleanType()),
    ("price_history", ArrayType(_s(("price", DoubleType()), ("date", TimestampNTZType())))),
    ("creation_date", TimestampNTZType()),
)

USERS = _s(
    ("user_id", StringType()),
    ("geo_data", _s(("city", StringType()), ("state", StringType()), ("country", StringType()))),
    ("registration_date", TimestampNTZType()),
    ("last_active", TimestampNTZType()),
)

PAGE_VIEW = _s(
    ("timestamp", TimestampNTZType()),
    ("page_type", StringType()),
    ("product_id", StringType()),
    ("category_id", StringType()),
    ("view_duration", IntegerType()),
)

CART_LINE = _s(("quantity", IntegerType()), ("price", DoubleType()))

SESSIONS = _s(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("duration_seconds", IntegerType()),
    ("geo_data", _s(("city", StringType()), ("state", StringType()),
                    ("country", StringType()), ("ip_address", StringType()))),
    ("device_profile", _s(("type", StringType()), ("os", StringType()), ("browser", StringType()))),
    ("viewed_products", ArrayType(StringType())),
    ("page_views", ArrayType(PAGE_VIEW)),
    ("cart_contents", MapType(StringType(), CART_LINE)),
    ("conversion_status", StringType()),
    ("referrer", StringType()),
)

SESSION_UPDATES = StructType(SESSIONS.fields + [StructField("delivered_at", TimestampNTZType(), True)])

ORDER_ITEM = _s(
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", DoubleType()),
    ("subtotal", DoubleType()),
)

PURCHASES = _s(
    ("transaction_id", StringType()),
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("timestamp", TimestampNTZType()),
    ("items", ArrayType(ORDER_ITEM)),
    ("subtotal", DoubleType()),
    ("discount", DoubleType()),
    ("total", DoubleType()),
    ("payment_method", StringType()),
    ("status", StringType()),
)

PAGE_HITS = _s(
    ("hit_id", LongType()),
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("ts", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("page_type", StringType()),
    ("product_id", StringType()),
    ("category_id", StringType()),
    ("cart_quantity", IntegerType()),
    ("price", DoubleType()),
    ("device_type", StringType()),
    ("referrer", StringType()),
)

SHOP_TABLES: dict[str, StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "users": USERS,
    "sessions": SESSIONS,
    "session_updates": SESSION_UPDATES,
    "purchases": PURCHASES,
    "page_hits": PAGE_HITS,
}

# The key that identifies one record of each table; repeated keys are copies.
TABLE_KEYS: dict[str, list[str]] = {
    "categories": ["category_id"],
    "products": ["product_id"],
    "users": ["user_id"],
    "sessions": ["session_id"],
    "session_updates": ["session_id", "delivered_at"],
    "purchases": ["transaction_id"],
    "page_hits": ["hit_id"],
}
