"""Order views: parsed addresses, order lists with customers, order lines and nested order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.functions.addresses import address_struct, with_parsed_address
from shopworks.functions.dates import us_date
from shopworks.functions.images import NO_IMAGE
from shopworks.functions.joins import small_side
from shopworks.functions.pricing import line_total
from shopworks.operators.reports import profile_name
from shopworks.sources.schemas import ADDRESS_FIELDS


def parse_shipping_addresses(shop_orders: DataFrame) -> DataFrame:
    parsed = with_parsed_address(shop_orders.select(F.col("id").alias("order_id"), "shipping_address"),
                                 "shipping_address", "a")
    return parsed.select("order_id", *[F.col(f"a.{f}").alias(f) for f in ADDRESS_FIELDS], F.col("a.valid"))


def orders_with_user(shop_orders: DataFrame, accounts: DataFrame, user_id=None, order_id=None) -> DataFrame:
    orders = shop_orders
    if user_id is not None:
        orders = orders.where(F.col("user_id") == user_id)
    if order_id is not None:
        orders = orders.where(F.col("id") == order_id)
    users = accounts.select(F.col("id").alias("user_id"), "username")
    return (
        orders.join(users, "user_id", "left")
        .select(
            F.col("id").alias("order_id"), "user_id", "username", "total_amount", "status", "shipping_address",
            "created_at",
        )
        .orderBy(F.desc("created_at"), "order_id")
    )


def orders_with_customer(shop_orders: DataFrame, profiles: DataFrame) -> DataFrame:
    named = shop_orders.join(profile_name(profiles), "user_id", "left")
    return named.select(
        F.col("id").alias("order_id"),
        F.coalesce("profile_name", F.lit("Guest")).alias("customer_name"),
        "total_amount", "status", us_date(F.col("created_at")).alias("date_text"), "created_at",
    ).orderBy(F.desc("created_at"), "order_id").drop("created_at")


def order_lines_detail(order_lines: DataFrame, products: DataFrame, order_id=None) -> DataFrame:
    lines = order_lines if order_id is None else order_lines.where(F.col("order_id") == order_id)
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "image_url",
                              F.lit(True).alias("_known"))
    return lines.join(catalog, "product_id", "left").select(
        F.col("id").alias("line_id"), "order_id", "product_id",
        F.when(F.col("_known").isNull(), F.lit("Unknown Product")).otherwise(F.col("product_name")).alias(
            "product_name"
        ),
        F.coalesce("image_url", F.lit(NO_IMAGE)).alias("image"), "quantity", "price",
        line_total().alias("line_total"),
    )


ITEM_TYPE = "array<struct<line_id:bigint,product_id:bigint,name:string,quantity:int,price:decimal(10,2),line_total:decimal(20,2)>>"


def order_details(
    shop_orders: DataFrame, accounts: DataFrame, order_lines: DataFrame, products: DataFrame, owner_id=None
) -> DataFrame:
    """One nested record per order; with ``owner_id`` only that account's orders (the customer view)."""
    orders = shop_orders if owner_id is None else shop_orders.where(F.col("user_id") == owner_id)
    lines = order_lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "price")
    if owner_id is not None:
        lines = lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    named = lines.join(small_side(products.select(F.col("id").alias("product_id"), "name")), "product_id", "left")
    items = named.groupBy("order_id").agg(
        F.array_sort(
            F.collect_list(F.struct("line_id", "product_id", "name", "quantity", "price",
                                    line_total().alias("line_total")))
        ).alias("items")
    )
    users = accounts.select(F.col("id").alias("user_id"), "username", "email")
    out = orders.join(users, "user_id", "left").join(items, F.col("id") == F.col("order_id"), "left")
    out = with_parsed_address(out, "shipping_address", "_addr")
    return out.select(
        F.col("id").alias("order_id"), "user_id", "username", "email", "status", "total_amount", "created_at",
        address_struct(F.col("_addr")).alias("shipping"),
        F.coalesce(F.col("items"), F.array().cast(ITEM_TYPE)).alias("items"),
    )


def order_history(shop_orders: DataFrame, order_lines: DataFrame, user_id=None) -> DataFrame:
    orders = shop_orders if user_id is None else shop_orders.where(F.col("user_id") == user_id)
    counts = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    joined = orders.join(counts, F.col("id") == F.col("order_id"), "left").drop("order_id")
    joined = with_parsed_address(joined, "shipping_address", "_addr")
    addr = F.col("_addr")
    return joined.select(
        "user_id", F.col("id").alias("order_id"), "created_at", "status", "total_amount",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        addr["fullName"].alias("fullName"), addr["address"].alias("address"), addr["city"].alias("city"),
    ).orderBy("user_id", F.desc("created_at"), "order_id")
