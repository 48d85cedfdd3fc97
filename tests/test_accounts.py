"""Exported account data against the tables, and return probabilities against what customers did."""

import glob
import gzip
import json
import os

import pandas as pd
import pytest

from shopworks.operators.accounts import returning_customers
from shopworks.plans.accounts import HELD, export_account_data


def test_every_row_of_every_account(spark, sf001, tmp_path):
    got = export_account_data(spark, sf001, out_dir=str(tmp_path)).toPandas()
    tables = {name: pd.read_parquet(f"{sf001}/{name}.parquet") for name in (*HELD, "guest_carts")}
    ids, orders = set(tables["accounts"].id), tables["shop_orders"].set_index("id").user_id
    for name, rows in tables.items():
        if name == "cart_log":
            rows = rows.drop_duplicates("seq")
        owner = {"accounts": lambda: rows.id, "order_lines": lambda: rows.order_id.map(orders)}.get(name, lambda: rows.user_id)()
        key = rows["seq" if name == "cart_log" else "id"]
        mine = got[got.table_name == name]
        assert sorted(zip(mine.user_id, mine.row_id)) == sorted((int(u), k) for u, k in zip(owner, key) if u in ids)
        record = json.loads(mine.record.iloc[0])
        assert list(record) == list(rows.columns)
        text = next((c for c in ("username", "shipping_address", "comment", "address") if isinstance(rows[c].iloc[0] if c in rows else None, str)), None)
        if text:
            texts = dict(zip(key, rows[text]))
            assert all(json.loads(r)[text] == texts[k] for k, r in zip(mine.row_id, mine.record))
    files = sorted(glob.glob(f"{tmp_path}/accounts.jsonl/*.json.gz"))
    written = [json.loads(x)["user_id"] for p in files for x in gzip.open(p, "rt", encoding="utf-8")]
    assert written == sorted(written) and len(written) == len(got)


def test_export_takes_less_space_than_its_records(spark, sf001, tmp_path):
    got = export_account_data(spark, sf001, out_dir=str(tmp_path))
    written = sum(os.path.getsize(p) for p in glob.glob(f"{tmp_path}/accounts.jsonl/part-*"))
    assert 0 < written < got.selectExpr("sum(octet_length(record))").first()[0] / 4


def test_some_accounts_only(spark, sf001, tmp_path):
    got = export_account_data(spark, sf001, [2, 5, -1], str(tmp_path)).toPandas()
    assert set(got.user_id) == {2, 5} and (got.table_name == "accounts").sum() == 2


@pytest.mark.parametrize("as_of", ["2025-06-01", "2025-03-01", "2024-09-01"])
def test_predictions_beat_the_latest_share(spark, sf001, as_of):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    got = returning_customers(orders, as_of).toPandas().set_index("user_id").probability
    rows, now, month = orders.toPandas(), pd.Timestamp(as_of), pd.Timedelta(days=30)
    assert set(got.index) == set(rows.user_id[rows.created_at < now]) and got.between(0, 1).all()

    def ordered(start):
        return got.index.isin(rows.user_id[(rows.created_at >= start) & (rows.created_at < start + month)])

    came, naive = ordered(now), ordered(now - month).mean()
    assert ((got - came) ** 2).mean() < ((naive - came) ** 2).mean()


def test_customers_without_history_and_none(spark):
    orders = spark.sql("SELECT 7L AS user_id, timestamp_ntz'2025-05-31' AS created_at")
    (row,) = returning_customers(orders).collect()
    assert 0 < row.probability < 1
    assert returning_customers(orders.limit(0)).count() == 0
