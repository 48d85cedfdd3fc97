"""Streaming jobs run over the tables in ``folder``: the table file itself is the stream's input, all
available input is processed, and the current view is read back from the output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.plans.output import output_root
from shopworks.sources.tables import StoreTables
from shopworks.streaming.cart_state import run_cart_state
from shopworks.streaming.coupon_counts import run_coupon_counts
from shopworks.streaming.daily_sales import run_daily_sales


def stream_cart_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    root = output_root(spark, "stream_cart_state", out_dir)
    products = StoreTables(spark, folder).products
    return run_cart_state(spark, folder, products, root + "/carts", root + "/checkpoint", "cart_log.parquet")


def stream_coupon_redemptions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    root = output_root(spark, "stream_coupon_redemptions", out_dir)
    coupons = StoreTables(spark, folder).coupons
    return run_coupon_counts(spark, folder, coupons, root + "/counts", root + "/checkpoint", "cart_log.parquet")


def stream_daily_sales(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    root = output_root(spark, "stream_daily_sales", out_dir)
    return run_daily_sales(spark, folder, root + "/days", root + "/checkpoint", file_glob="shop_orders.parquet")
