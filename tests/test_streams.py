"""Streams equal their batch twins across micro-batches and across a stop and restart."""

import os
import random
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from shopworks.operators import carts as K
from shopworks.operators import reports as R
from shopworks.plans import streams
from shopworks.sources.schemas import SCHEMAS
from shopworks.sources.tables import StoreTables
from shopworks.streaming.cart_state import _deciding, _quantity, run_cart_state
from shopworks.streaming.daily_sales import run_daily_sales


def split(src: str, dst: str, parts: int) -> list[str]:
    """Cut one Parquet file into ``parts`` files that keep the file order (arrival order)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_cart_stream_restart(spark, sf001):
    t = StoreTables(spark, sf001)
    work = tempfile.mkdtemp(prefix="cart-stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = split(os.path.join(sf001, "cart_log.parquet"), staged, 4)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run_cart_state(spark, source, t.products, out, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    got = run_cart_state(spark, source, t.products, out, ckpt, max_files_per_trigger=1)
    want = K.apply_cart_commands(t.cart_log, t.products)
    assert sorted(got.collect()) == sorted(want.collect())


def test_late_requests_take_their_place():
    """Made-up requests of one product, in every order and cut anywhere, leave the line that their seqs decide."""
    draw = random.Random(7)
    for _ in range(3000):
        requests = [(seq, draw.choice(["add", "set"]), 1, draw.choice([0, 2, 5])) for seq in range(draw.randrange(1, 7))]
        requests = [r if r[1] == "set" else (*r[:3], r[3] + 1) for r in requests]
        held: list[tuple] = []
        for request in draw.choices(requests, k=4) + draw.sample(requests, len(requests)):
            held = _deciding(sorted({*held, request}))
        assert _quantity(held) == _quantity(requests)


def test_daily_stream_restart(spark, sf001):
    t = StoreTables(spark, sf001)
    work = tempfile.mkdtemp(prefix="daily-stream-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = split(os.path.join(sf001, "shop_orders.parquet"), staged, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    os.link(files[0], os.path.join(source, os.path.basename(files[0])))
    run_daily_sales(spark, source, out, ckpt, max_files_per_trigger=1)
    for f in files[1:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    got = run_daily_sales(spark, source, out, ckpt, max_files_per_trigger=1)
    want = R.daily_sales(t.shop_orders, None, None)
    assert sorted(got.collect()) == sorted(want.collect())


def store(spark, folder, name: str, rows: list[dict]) -> None:
    """Write made-up rows as the table ``name``, a folder with a file for each row."""
    for row in rows:
        spark.createDataFrame([row], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_cart_stream_reads_a_table_of_many_files(spark, tmp_path):
    asked = [(1, 7, "add", 5, 2), (2, 7, "add", 5, 1), (3, 8, "add", 5, 4), (4, 8, "remove", 5, None)]
    store(spark, tmp_path, "cart_log", [dict(zip(("seq", "user_id", "op", "product_id", "quantity"), row)) for row in asked])
    store(spark, tmp_path, "products", [{"id": 5}])
    assert [tuple(r) for r in streams.stream_cart_state(spark, str(tmp_path)).collect()] == [(7, 5, 3)]


def test_coupon_stream_reads_a_table_of_many_files(spark, tmp_path):
    asked = [(1, "coupon", "TEN"), (2, "coupon", "ten"), (2, "coupon", "ten"), (3, "coupon", "other"), (4, "clear", None)]
    store(spark, tmp_path, "cart_log", [dict(zip(("seq", "op", "code"), row)) for row in asked])
    store(spark, tmp_path, "coupons", [{"id": 1, "code": "Ten", "times_used": 4}])
    assert [tuple(r) for r in streams.stream_coupon_redemptions(spark, str(tmp_path)).collect()] == [(1, "Ten", 2, 6)]


def test_daily_stream_reads_a_table_of_many_files(spark, tmp_path):
    placed = [(datetime(2025, 3, 1, 9), Decimal("2.50")), (datetime(2025, 3, 1, 23), Decimal("1.25")), (datetime(2025, 3, 4), Decimal("7.00"))]
    store(spark, tmp_path, "shop_orders", [{"created_at": at, "total_amount": total} for at, total in placed])
    got = sorted(tuple(r) for r in streams.stream_daily_sales(spark, str(tmp_path)).collect())
    assert got == [(date(2025, 3, 1), 2, Decimal("3.75")), (date(2025, 3, 4), 1, Decimal("7.00"))]
