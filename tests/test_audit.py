"""The constraint audit on hand-built tables holding one violation of each kind."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopworks.operators.quality import AUDITED, audit_constraints, missing_parents
from shopworks.sources.schemas import SCHEMAS

TS = dt.datetime(2025, 6, 1)


def test_each_violation_is_counted(spark):
    # Made-up rows: every account name, e-mail and code below is invented for the test.
    rows = {
        "accounts": [(1, "Ann", "a@x.io", "user", "active", TS), (2, "ann", "b@x.io", "boss", None, TS),
                     (2, "b" * 51, "B@X.IO", None, "gone", TS), (4, None, "c@x.io", None, None, TS)],
        "profiles": [(1, 1, "A", "B", None, None, None, None, None, TS, TS),
                     (2, 1, "A", "B", None, None, None, None, None, TS, TS),
                     (3, 99, "A", "B", None, None, None, None, None, TS, TS)],
        "addresses": [(1, 98, "A", "B", "e", "a", "c", "s", "z", TS, TS)],
        "categories": [(1, "Tops", None, "x.jpg")],
        "products": [(1, "p" * 256, None, Decimal("1"), None, 1, 7, None, "Men", False, TS),
                     (2, "ok", None, Decimal("1"), None, 1, None, None, "men", False, TS)],
        "product_images": [(1, 3, "x.jpg", None, TS)],
        "product_faqs": [(1, 1, "q" * 256, "a", TS)],
        "shop_orders": [(1, 1, Decimal("1"), "done", "{}", None, TS)],
        "order_lines": [(1, 5, 6, 1, Decimal("1"), TS), (2, 1, 1, 1, Decimal("1"), TS)],
        "reviews": [(1, 1, 1, 6, None, TS), (2, 1, 1, None, None, TS), (3, 9, 9, 3, None, TS)],
        "coupons": [(1, "SAVE", "percent", Decimal("1"), None, None, None),
                    (2, "save", "gift", Decimal("1"), None, None, None)],
    }
    tables = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in AUDITED}
    got = {(r.table_name, r.rule): r.violations for r in audit_constraints(tables).collect()}
    assert got[("accounts", "primary_key")] == 2
    assert got[("accounts", "not_null")] == 1
    assert got[("accounts", "unique")] == 3
    assert got[("accounts", "enum")] == 2
    assert got[("accounts", "length")] == 1
    assert got[("profiles", "unique")] == 2
    assert got[("profiles", "foreign_key")] == 1
    assert got[("addresses", "foreign_key")] == 1
    assert got[("products", "foreign_key")] == 1
    assert got[("products", "enum")] == 1
    assert got[("products", "length")] == 1
    assert got[("product_images", "foreign_key")] == 1
    assert got[("product_faqs", "length")] == 1
    assert got[("shop_orders", "enum")] == 1
    assert got[("order_lines", "foreign_key")] == 1
    assert got[("reviews", "rating")] == 1
    assert got[("reviews", "foreign_key")] == 1
    assert got[("coupons", "unique")] == 2
    assert got[("coupons", "enum")] == 1
    assert got[("categories", "primary_key")] == 0
    assert len(got) == 42


def test_missing_parents_equal_the_difference_of_ids(spark):
    # Made-up ids around the edges of bitmaps, 0 and below included.
    edges = [-40_000, -1, 0, 1, 32_768, 32_769, 65_536, 5_000_000_000]
    parents, children = edges[::2], edges * 2 + [None]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in AUDITED}
    tables["shop_orders"] = spark.createDataFrame([(i,) for i in parents], "id long").withColumn("user_id", F.lit(None).cast("long"))
    tables["order_lines"] = spark.createDataFrame([(i,) for i in children], "order_id long").withColumn("product_id", F.lit(None).cast("long"))
    missing = missing_parents(tables)
    assert list(missing) == [("order_lines", "order_id")]
    assert sorted(r.id for r in missing["order_lines", "order_id"].collect()) == sorted(set(children) - set(parents) - {None})
    tables["order_lines"] = tables["order_lines"].where(F.col("order_id").isin(parents))
    assert missing_parents(tables) == {}
