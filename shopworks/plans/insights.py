"""Analyses over the store tables in ``folder``, and the job that posts orders and refreshes the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.operators import carts as K
from shopworks.operators import catalog as C
from shopworks.operators import coupons as CP
from shopworks.operators import insights as N
from shopworks.operators import reports as R
from shopworks.operators.checkout import max_id
from shopworks.plans.carts import place_orders
from shopworks.plans.output import grown_table, output_root, save
from shopworks.sources.tables import StoreTables


def reconcile_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile all orders; those that don't add up are also written as the table ``set_aside``."""
    t = StoreTables(spark, folder)
    root = output_root(spark, "reconcile_orders", out_dir)
    report = save(spark, N.reconcile_orders(t.shop_orders, t.order_lines), root, "report")
    save(spark, report.where(F.col("outcome").isin(*N.SET_ASIDE)), root, "set_aside")
    return report


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return N.bought_together(StoreTables(spark, folder).order_lines)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return N.customer_cohorts(StoreTables(spark, folder).shop_orders)


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    decisions = CP.redeem_coupons(t.cart_log, t.coupons)
    return N.checkout_funnel(t.cart_log, decisions, K.validate_checkouts(t.cart_log, t.products))


def forecast_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return N.forecast_demand(t.products, t.shop_orders, t.order_lines)


def refresh_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Place the request log's orders, then write the sales reports over the tables as they are afterwards.

    Returns the orders per day. New orders and lines are appended rows under the run folder, as in ``place_orders``.
    """
    t = StoreTables(spark, folder)
    root = output_root(spark, "refresh_store", out_dir)
    last_order = max_id(t.shop_orders)
    place_orders(spark, folder, root)
    decisions = spark.read.parquet(f"{root}/coupon_decisions.parquet")
    save(spark, CP.coupons_after(t.coupons, decisions), root, "coupons")
    orders = grown_table(spark, folder, root, "shop_orders")
    lines = grown_table(spark, folder, root, "order_lines")
    products = spark.read.parquet(f"{root}/products.parquet")
    reports = {
        "dashboard_kpis": R.dashboard_kpis(orders),
        "monthly_sales": R.monthly_sales(orders),
        "sales_by_category": R.sales_by_category(t.categories, products, lines, orders),
        "top_products": R.top_products(products, lines),
        "inventory_stats": C.inventory_stats(products),
    }
    for name, report in reports.items():
        save(spark, report, f"{root}/reports", name)
    return save(spark, N.orders_by_day(orders, lines, last_order + 1), root, "orders_by_day")
