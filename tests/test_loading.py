"""Rows prepared for a database load, against a plain version in pandas and the constraint audit."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopworks.operators.quality import AUDITED, ENUMS, FOREIGN_KEYS, LENGTHS, UNIQUE, audit_constraints
from shopworks.plans.loading import prepare_database_load
from shopworks.sources.schemas import REQUIRED, SCHEMAS

ORDER = ("accounts", "categories", "coupons", "profiles", "addresses", "products", "shop_orders", "product_images",
         "product_faqs", "order_lines", "reviews")
TS = dt.datetime(2025, 6, 1)


def plain(folder):
    """Counts by outcome per table, each row judged by itself."""
    ids, want = {}, {}
    for name in ORDER:
        rows = pd.read_parquet(f"{folder}/{name}.parquet")
        broken = rows[list(REQUIRED[name])].isna().any(axis=1)
        for c, allowed in ENUMS.get(name, {}).items():
            broken |= rows[c].notna() & ~rows[c].isin(allowed)
        for c, most in LENGTHS.get(name, {}).items():
            broken |= rows[c].str.len().fillna(0) > most
        if name == "reviews":
            broken |= rows.rating.notna() & ~rows.rating.between(1, 5)
        twice = rows.duplicated("id") & rows.id.notna()
        for c, fold in UNIQUE.get(name, []):
            value = rows[c].str.lower() if fold else rows[c]
            twice |= value.notna() & (rows.id > rows.groupby(value).id.transform("min"))
        orphan, lost = pd.Series(False, rows.index), pd.Series(False, rows.index)
        for c, parent in FOREIGN_KEYS.get(name, {}).items():
            gone = rows[c].notna() & ~rows[c].isin(ids[parent])
            if c == "category_id":
                lost = gone
            else:
                orphan |= gone
        kept = ~(broken | twice | orphan)
        ids[name] = set(rows.id[kept])
        want[name] = (len(rows), kept.sum(), broken.sum(), (twice & ~broken).sum(), (orphan & ~twice & ~broken).sum(), (lost & kept).sum())
    return want


def violations(spark, root):
    kept = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet/outcome=kept") for name in AUDITED}
    return audit_constraints(kept).agg(F.sum("violations")).first()[0]


def test_given_tables(spark, sf001, tmp_path):
    got = {r.table_name: tuple(r)[1:] for r in prepare_database_load(spark, sf001, str(tmp_path)).collect()}
    assert got == plain(sf001)
    assert violations(spark, tmp_path) == 0


def test_every_outcome(spark, tmp_path):
    # Made-up rows: every name, e-mail and code below is invented for the test.
    rows = {name: [] for name in AUDITED} | {
        "accounts": [(1, "Ann", "a@x.io", "boss", "active", TS), (2, "ann", "b@x.io", None, None, TS), (3, "Bo", "c@x.io", None, None, TS),
                     (3, "Cy", "d@x.io", None, None, TS), (4, "Di", "e@x.io", None, None, TS)],
        "categories": [(1, "Tops", None, "x.jpg"), (2, None, None, "x.jpg")],
        "products": [(i, "p", None, Decimal(1), None, 1, c, None, None, False, TS) for i, c in ((1, 1), (2, 2), (3, 9), (4, None))],
        "shop_orders": [(1, 4, Decimal(1), None, "{}", None, TS), (2, 2, Decimal(1), None, "{}", None, TS)],
        "order_lines": [(1, 1, 1, 1, Decimal(1), TS), (2, 2, 1, 1, Decimal(1), TS), (3, 1, 8, 1, Decimal(1), TS)],
        "coupons": [(1, "SAVE", "percent", Decimal(1), None, None, None), (2, "save", "fixed", Decimal(1), None, None, None)],
    }
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    for name, found in rows.items():
        spark.createDataFrame(found, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    got = {r.table_name: tuple(r)[1:] for r in prepare_database_load(spark, folder, root).collect()}
    assert got["accounts"] == (5, 2, 1, 2, 0, 0)
    assert got["products"] == (4, 4, 0, 0, 0, 2)
    assert got["shop_orders"] == (2, 1, 0, 0, 1, 0)
    assert got["order_lines"] == (3, 1, 0, 0, 2, 0)
    assert got["coupons"] == (2, 1, 0, 1, 0, 0)
    assert got["reviews"] == (0, 0, 0, 0, 0, 0)
