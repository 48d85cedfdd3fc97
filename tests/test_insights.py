"""Analyses of orders and visits, and row edits, against pandas versions and small rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shopworks.operators import edits as E
from shopworks.operators import insights as N
from shopworks.plans import insights
from shopworks.plans.output import grown_table
from shopworks.session import run_dir
from shopworks.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("as_of,days", [("2025-06-01", 30), ("2025-01-01", 30), ("2025-05-01", 14)])
def test_forecast_beats_repeating_the_last_period(spark, sf001, as_of, days):
    products, orders, lines = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("products", "shop_orders", "order_lines"))
    got = N.forecast_demand(products, orders, lines, as_of, days).toPandas().set_index("product_id")
    sold = lines.toPandas().merge(orders.toPandas(), left_on="order_id", right_on="id", suffixes=("", "_order"))
    now, length = pd.Timestamp(as_of), pd.Timedelta(days=days)

    def units(start):
        inside = (sold.created_at_order >= start) & (sold.created_at_order < start + length)
        return sold[inside].groupby("product_id").quantity.sum().reindex(got.index, fill_value=0)

    actual = units(now)
    assert len(got) == products.count() and got.forecast.notna().all()
    assert (got.forecast - actual).abs().mean() <= (units(now - length) - actual).abs().mean()


def test_refresh_store(spark, sf001):
    root = run_dir(spark, "test-refresh")
    days = insights.refresh_store(spark, sf001, root).toPandas()
    orders, lines = (grown_table(spark, sf001, root, n) for n in ("shop_orders", "order_lines"))
    assert days.order_count.sum() == orders.count() and days.units.sum() == lines.join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").agg(F.sum("quantity")).first()[0]
    assert days.new_orders.sum() == spark.read.parquet(f"{root}/numbered_orders.parquet").count() > 0
    kpis = spark.read.parquet(f"{root}/reports/dashboard_kpis.parquet").first()
    assert kpis.total_orders == orders.count()


def test_row_edits(spark):
    faqs = spark.createDataFrame([(i, 1, f"q{i}", f"a{i}", T0) for i in (1, 2, 3, 9)], SCHEMAS["product_faqs"])
    edits = spark.createDataFrame([
        (1, "update", 1, None, "x", "y"), (2, "update", 1, None, "new", " "), (3, "update", 1, None, "", "z"),
        (4, "delete", 2, None, None, None), (5, "update", 2, None, "late", "late"), (6, "delete", 77, None, None, None),
        (7, "insert", None, 4, "q", "a"), (8, "insert", None, 4, None, "a"), (9, "insert", None, 5, "r", "b"),
    ], "seq long, action string, id long, product_id long, question string, answer string")
    result = E.edit_faqs(faqs, edits)
    assert sorted((r.id, r.product_id, r.question, r.answer) for r in result.output.collect()) == [
        (1, 1, "new", " "), (3, 1, "q3", "a3"), (9, 1, "q9", "a9"), (10, 4, "q", "a"), (11, 5, "r", "b")]
    assert sorted(r.seq for r in result.rejected.collect()) == [3, 8]


def test_product_edits(spark):
    products = spark.createDataFrame(
        [(i, "Coat", None, Decimal("9.00"), None, 5, 1, None, "men", False, T0) for i in (1, 2, 3)], SCHEMAS["products"])
    edits = spark.createDataFrame([
        (1, 1, "Hat", None, Decimal("3.00"), 0, ""), (2, 2, "ab", Decimal("0.00"), Decimal("-1.00"), -1, "Men"),
    ], "seq long, id long, name string, price decimal(10,2), discount_price decimal(10,2), stock int, gender string")
    got = {r.id: r for r in E.edit_products(products, edits).output.collect()}
    assert tuple(got[1])[1:] == ({}, "Hat", Decimal("9.00"), Decimal("3.00"), 0, "men")
    assert set(got[2].errors) == {"name", "price", "discount_price", "stock", "gender"} and got[2].name == "Coat"
    assert got[3].errors == {}
