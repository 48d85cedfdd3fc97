"""Properties: the closed-form cart fold equals a sequential fold; the range-cut ranks equal plain ranks."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopworks.operators import carts as K
from shopworks.operators.sequence import bucketed_rank, next_marker_seq, ordered_position
from shopworks.sources.schemas import ADDRESS_FIELDS, SCHEMAS

TS = dt.datetime(2025, 6, 1)
ADDR = {f: "x" for f in ADDRESS_FIELDS}

command = st.tuples(
    st.sampled_from(["add", "add", "set", "remove", "clear", "checkout", "coupon"]),
    st.integers(1, 3),            # user
    st.integers(1, 4),            # product (4 is unknown)
    st.one_of(st.none(), st.integers(-1, 5)),
    st.booleans(),                # checkout has payment and address
)


def fold(cmds):
    carts = {}
    for op, u, p, q, ok in cmds:
        c = carts.setdefault(u, {})
        if op == "add" and p != 4 and q is not None and q >= 1:
            c[p] = c.get(p, 0) + q
        elif op == "set" and p in c and q is not None:
            if q <= 0:
                del c[p]
            else:
                c[p] = q
        elif op == "remove":
            c.pop(p, None)
        elif op == "clear" or (op == "checkout" and ok):
            c.clear()
    return sorted((u, p, q) for u, c in carts.items() for p, q in c.items())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(command, max_size=40))
def test_fold_equals_sequential(spark, cmds):
    rows = []
    for seq, (op, u, p, q, ok) in enumerate(cmds):
        item = op in ("add", "set", "remove")
        rows.append((seq * 7 + 3, TS, u, op, p if item else None, q if op in ("add", "set") else None,
                     None, ("card" if ok else "") if op == "checkout" else None,
                     ADDR if op == "checkout" else None))
    log = spark.createDataFrame(rows + rows[:3], SCHEMAS["cart_log"])
    products = spark.createDataFrame(
        [(i, "p", None, 1, None, 10, 1, None, None, False, TS) for i in (1, 2, 3)],
        "id bigint, name string, description string, price int, discount_price int, stock int, category_id bigint,"
        " image_url string, gender string, is_featured boolean, created_at timestamp_ntz",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    got = sorted(tuple(r) for r in K.apply_cart_commands(log, products).collect())
    assert got == fold(cmds)
    segmented = sorted(tuple(r) for r in K.segment_lines(log, products).where("seg is null")
                       .select("user_id", "product_id", "quantity").collect())
    assert segmented == got


def test_ranks_and_markers_match_plain_windows(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * 13 % 3001).alias("seq"),
        ((F.col("id") % 17) == 0).alias("mark"),
    )
    w = Window.partitionBy("k").orderBy("seq")
    plain = df.withColumn("rank", F.row_number().over(w))
    cut = bucketed_rank(df, ["k"], "seq", bucket_size=64)
    assert sorted(plain.collect()) == sorted(cut.select(*plain.columns).collect())
    ahead = Window.partitionBy("k").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, 0)
    plain_next = df.withColumn("nxt", F.min(F.when(F.col("mark"), F.col("seq"))).over(ahead))
    cut_next = next_marker_seq(df, ["k"], "seq", F.col("mark"), "nxt", bucket_size=64)
    assert sorted(plain_next.collect()) == sorted(cut_next.select(*plain_next.columns).collect())
    whole = df.withColumn("position", F.row_number().over(Window.orderBy(F.desc("seq"), "k")))
    pos = ordered_position(df, [F.desc("seq"), F.asc("k")])
    assert sorted(whole.collect()) == sorted(pos.select(*whole.columns).collect())
