"""Reports over bucketed orders: the same rows, without a shuffle between orders and lines."""

import re

from shopworks.operators.orders import order_details
from shopworks.operators.reports import sales_by_category
from shopworks.sources.buckets import BucketedTables, save_in_buckets
from shopworks.sources.tables import StoreTables


def shuffled_by_order(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\((?:order_id|id)#\d+L, \d+\)", plan)


def test_orders_meet_their_lines_in_buckets(spark, sf001):
    save_in_buckets(spark, sf001, "bucket_test", buckets=8)
    plain, bucketed = StoreTables(spark, sf001), BucketedTables(spark, sf001, "bucket_test")
    sales = lambda t: sales_by_category(t.categories, t.products, t.order_lines, t.shop_orders)
    details = lambda t: order_details(t.shop_orders, t.accounts.hint("broadcast"), t.order_lines, t.products)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        for report in (sales, details):
            assert shuffled_by_order(report(plain)) and not shuffled_by_order(report(bucketed))
            assert sorted(map(str, report(plain).collect())) == sorted(map(str, report(bucketed).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
