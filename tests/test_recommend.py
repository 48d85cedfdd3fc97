"""Suggestions against what accounts bought afterwards, and on small rows made up for the test."""

import datetime as dt

import pandas as pd
import pytest

from shopworks.operators.recommend import recommend_products

TABLES = ("accounts", "products", "shop_orders", "order_lines")


@pytest.mark.parametrize("as_of", ["2025-06-01", "2025-01-01"])
def test_as_good_as_best_sellers(spark, sf001, as_of):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in TABLES]
    got = recommend_products(*tables, as_of).toPandas()
    accounts, products, orders, lines = (t.toPandas() for t in tables)
    assert len(got) == 10 * len(accounts) and not got.duplicated(["user_id", "product_id"]).any()
    assert set(got.product_id) <= set(products.id)
    sold = lines.merge(orders, left_on="order_id", right_on="id", suffixes=("", "_order"))
    now, month = pd.Timestamp(as_of), pd.Timedelta(days=30)
    before = sold[sold.created_at_order < now]
    best = before.groupby("product_id").quantity.sum().reset_index().sort_values(["quantity", "product_id"], ascending=[False, True])
    best = best.product_id.head(10).tolist()
    new = set(accounts.id) - set(before.user_id)
    assert all(x.sort_values("position").product_id.tolist() == best for _, x in got[got.user_id.isin(new)].groupby("user_id"))
    after = sold[(sold.created_at_order >= now) & (sold.created_at_order < now + month)]
    hits = after.merge(got, on=["user_id", "product_id"]).user_id.nunique()
    assert hits >= 0.9 * after[after.product_id.isin(best)].user_id.nunique()


def test_products_bought_together_come_first(spark):
    day = dt.datetime(2025, 1, 1)
    # Products 1 and 2 are always bought together, product 9 is the best seller; account 500 bought product 1 only.
    baskets = [(i, i, [1, 2]) for i in range(1, 200)] + [(i, i, [9]) for i in range(200, 500)] + [(500, 500, [1])]
    orders = spark.createDataFrame([(o, u, day) for o, u, _ in baskets], "id long, user_id long, created_at timestamp_ntz")
    lines = spark.createDataFrame([(o, p, 1) for o, _, b in baskets for p in b], "order_id long, product_id long, quantity int")
    accounts = spark.createDataFrame([(500,), (501,)], "id long")
    products = spark.createDataFrame([(p,) for p in (1, 2, 9)], "id long")

    def suggested(*tables):
        found = {}
        for r in recommend_products(*tables, k=5).orderBy("user_id", "position").collect():
            found.setdefault(r.user_id, []).append(r.product_id)
        return found

    assert suggested(accounts, products, orders, lines) == {500: [2, 9, 1], 501: [9, 1, 2]}
    assert suggested(accounts, products, orders.limit(0), lines) == {500: [1, 2, 9], 501: [1, 2, 9]}
    assert suggested(accounts, products.limit(0), orders, lines) == {}
