"""Report jobs: each reads the store tables in ``folder`` and returns the report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.operators import reports as R
from shopworks.sources.tables import StoreTables


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.table_counts(t.shop_orders, t.accounts, t.categories, t.products)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.dashboard_kpis(StoreTables(spark, folder).shop_orders)


def trailing_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.trailing_order_stats(StoreTables(spark, folder).shop_orders)


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_summary(StoreTables(spark, folder).shop_orders)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_sales(StoreTables(spark, folder).shop_orders)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales(StoreTables(spark, folder).shop_orders)


def dashboard_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return R.dashboard_monthly_sales(StoreTables(spark, folder).shop_orders)


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.sales_by_category(t.categories, t.products, t.order_lines, t.shop_orders)


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.product_monthly_sales(t.order_lines, t.shop_orders)


def product_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.product_sales_totals(t.products, t.order_lines, t.shop_orders)


def user_role_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_role_stats(StoreTables(spark, folder).accounts)


def filtered_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.filtered_sales(t.shop_orders, t.order_lines, t.products)


def account_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.account_summary(t.accounts, t.shop_orders)


def top_products_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.top_products_by_lines(t.products, t.order_lines)


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.top_selling_products(t.products, t.order_lines, t.shop_orders)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.top_products(t.products, t.order_lines)


def top_products_in_range(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.top_products_in_range(t.products, t.order_lines, t.shop_orders)


def filtered_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.filtered_products(t.products, t.order_lines, t.shop_orders)


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.recent_orders(t.shop_orders, t.accounts, t.profiles)


def recent_orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return R.recent_orders_with_items(t.shop_orders, t.accounts, t.order_lines, t.products)
