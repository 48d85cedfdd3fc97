"""Declared schemas of the store tables.

Money is decimal(10,2), times are timestamp_ntz holding UTC wall-clock time, ids are bigint.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(20, 2)
TS = T.TimestampNTZType()

ADDRESS_FIELDS = ("fullName", "address", "city", "state", "zipCode", "phone", "email")
ADDRESS = T.StructType([T.StructField(f, T.StringType()) for f in ADDRESS_FIELDS])


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in cols])


LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("id", LONG), ("username", STR), ("email", STR), ("role", STR), ("status", STR), ("created_at", TS)
    ),
    "profiles": _schema(
        ("id", LONG), ("user_id", LONG), ("first_name", STR), ("last_name", STR), ("address", STR),
        ("city", STR), ("state", STR), ("zip_code", STR), ("phone", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "addresses": _schema(
        ("id", LONG), ("user_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
        ("address", STR), ("city", STR), ("state", STR), ("zip_code", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "categories": _schema(("id", LONG), ("name", STR), ("description", STR), ("image_url", STR)),
    "products": _schema(
        ("id", LONG), ("name", STR), ("description", STR), ("price", MONEY), ("discount_price", MONEY),
        ("stock", INT), ("category_id", LONG), ("image_url", STR), ("gender", STR), ("is_featured", BOOL),
        ("created_at", TS),
    ),
    "product_images": _schema(
        ("id", LONG), ("product_id", LONG), ("image_path", STR), ("is_primary", BOOL), ("created_at", TS)
    ),
    "product_faqs": _schema(
        ("id", LONG), ("product_id", LONG), ("question", STR), ("answer", STR), ("created_at", TS)
    ),
    "shop_orders": _schema(
        ("id", LONG), ("user_id", LONG), ("total_amount", MONEY), ("status", STR), ("shipping_address", STR),
        ("payment_method", STR), ("created_at", TS),
    ),
    "order_lines": _schema(
        ("id", LONG), ("order_id", LONG), ("product_id", LONG), ("quantity", INT), ("price", MONEY),
        ("created_at", TS),
    ),
    "reviews": _schema(
        ("id", LONG), ("product_id", LONG), ("user_id", LONG), ("rating", INT), ("comment", STR), ("created_at", TS)
    ),
    "coupons": _schema(
        ("id", LONG), ("code", STR), ("discount_type", STR), ("discount_value", MONEY), ("expires_at", TS),
        ("usage_limit", INT), ("times_used", INT),
    ),
    "cart_log": _schema(
        ("seq", LONG), ("ts", TS), ("user_id", LONG), ("op", STR), ("product_id", LONG), ("quantity", INT),
        ("code", STR), ("payment_method", STR), ("shipping_address", ADDRESS),
    ),
}

# Columns that the table definitions declare NOT NULL (the rest may hold nulls).
REQUIRED: dict[str, tuple[str, ...]] = {
    "accounts": ("id", "username", "email", "created_at"),
    "profiles": ("id", "user_id", "created_at", "updated_at"),
    "addresses": (
        "id", "user_id", "first_name", "last_name", "email", "address", "city", "state", "zip_code",
        "created_at", "updated_at",
    ),
    "categories": ("id", "name", "image_url"),
    "products": ("id", "name", "price", "stock", "is_featured", "created_at"),
    "product_images": ("id", "product_id", "image_path", "created_at"),
    "product_faqs": ("id", "product_id", "question", "answer", "created_at"),
    "shop_orders": ("id", "user_id", "total_amount", "shipping_address", "created_at"),
    "order_lines": ("id", "order_id", "product_id", "quantity", "price", "created_at"),
    "reviews": ("id", "product_id", "user_id", "created_at"),
    "coupons": ("id", "code", "discount_type", "discount_value"),
    "cart_log": ("seq", "ts", "user_id", "op"),
}

STORE_TABLES: tuple[str, ...] = tuple(SCHEMAS)
