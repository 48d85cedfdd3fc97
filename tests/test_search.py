"""Searches for many terms give the rows of one search for each term."""

import datetime as dt
from decimal import Decimal

from shopworks.operators.catalog import search_products
from shopworks.operators.search import search_terms
from shopworks.sources.schemas import SCHEMAS

TS = dt.datetime(2025, 6, 1)


def test_matches_equal_single_searches(spark):
    # Made-up products with wildcards, backslashes, line breaks, an emoji and empty texts.
    texts = [("100% Cotton", None), ("a_b shirt", ""), ("Back\\slash", "soft\ncotton"), ("É", "ab"), ("", "x" * 3000), ("😀 Cap", "%"), ("100% cotton", "Wool")]
    products = spark.createDataFrame([(i, n, d, Decimal(1), None, 1, None, None, None, False, TS) for i, (n, d) in enumerate(texts)], SCHEMAS["products"])
    terms = ["cotton", "COTTON", "0% c", "a_b", "_", "%", "%%", "\\", "", "é", "e", "b", "ab", "😀", "t\nc", "xxxx", "none", "c_t%n", "_____________", None]
    found = search_terms(products, spark.createDataFrame([(t,) for t in terms], "term string"))
    expected = {(t.lower(), r.id) for t in terms if t is not None for r in search_products(products, t).collect()}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
