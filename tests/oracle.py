"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shopworks.sources.schemas import STORE_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = r.asDict(recursive=True).values() if hasattr(r, "asDict") else r
        norm = []
        for v in vals:
            if isinstance(v, decimal.Decimal):
                v = float(v)
            elif isinstance(v, int) and not isinstance(v, bool):
                v = float(v)
            norm.append(_norm(v))
        out.append(tuple(norm))
    return out


def _row_key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = normalize_rows(spark_df.collect())
    want = normalize_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_row_key), sorted(want, key=_row_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark  {g}\n duckdb {w}"
