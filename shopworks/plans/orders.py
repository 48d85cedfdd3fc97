"""Order and account jobs over the store tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.operators import customers as U
from shopworks.operators import orders as O
from shopworks.sources.tables import StoreTables


def parse_shipping_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return O.parse_shipping_addresses(StoreTables(spark, folder).shop_orders)


def orders_with_user(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return O.orders_with_user(t.shop_orders, t.accounts)


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return O.orders_with_customer(t.shop_orders, t.profiles)


def order_lines_detail(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return O.order_lines_detail(t.order_lines, t.products)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return O.order_details(t.shop_orders, t.accounts, t.order_lines, t.products)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return O.order_history(t.shop_orders, t.order_lines)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return U.user_profiles(t.accounts, t.profiles)


def saved_addresses(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return U.saved_addresses(t.addresses, t.profiles, t.accounts)


def resolve_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return U.resolve_identifiers(U.address_identifiers(t.addresses), t.accounts)


def user_list(spark: SparkSession, folder: str) -> DataFrame:
    return U.user_list(StoreTables(spark, folder).accounts)


def reviews_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return U.reviews_enriched(t.reviews, t.accounts, t.products)
