"""Every account's stored cart, kept current while the cart request log arrives as a stream.

The log's files may arrive in any order, and requests may be delivered again at any time. The state of an account
therefore holds the requests since its last reset that can still decide what the cart holds. A late request takes its
place among them by ``seq``; one from before the reset has no effect, and neither has one that is already there.

After each micro-batch the touched accounts emit a full snapshot of their cart, numbered per account (a marker row
stands for an empty cart), so the current carts are the latest snapshot per account.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shopworks.functions.shipping import by_value
from shopworks.operators.carts import is_reset
from shopworks.sources.schemas import SCHEMAS
from shopworks.streaming.common import current_rows, file_stream, run_available

by_value(__name__)

SNAPSHOT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])
REQUEST = ["seq", "op", "product_id", "quantity"]
STATE = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("last_reset", T.LongType()),
    T.StructField("seqs", T.ArrayType(T.LongType())),
    T.StructField("ops", T.ArrayType(T.StringType())),
    T.StructField("products", T.ArrayType(T.LongType())),
    T.StructField("quantities", T.ArrayType(T.IntegerType())),
])


def _deciding(requests: list[tuple]) -> list[tuple]:
    """Those of one product's requests, in ``seq`` order, that decide its line whatever else may arrive.

    These are the last deletion, the last quantity set after it with the last add between the two, and all later adds.
    """
    kept: list[tuple] = []
    for request in requests:
        _, op, _, quantity = request
        if op == "add":
            kept.append(request)
        elif quantity <= 0:
            kept = [request]
        else:
            deletion = [r for r in kept[:1] if r[1] == "set" and r[3] <= 0]
            kept = deletion + [r for r in kept if r[1] == "add"][-1:] + [request]
    return kept


def _quantity(requests: list[tuple]) -> int:
    """The quantity after one product's deciding requests; 0 without a line."""
    quantity = 0
    for _, op, _, change in requests:
        if op == "add":
            quantity += change
        elif quantity:
            quantity = max(change, 0)
    return quantity


def _advance(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    version, last_reset, *held = state.get if state.exists else (0, -(1 << 62), [], [], [], [])
    rows = pd.concat([b[REQUEST] for b in batches])
    resets = rows.loc[rows["op"] == "clear", "seq"]
    last_reset = max(last_reset, int(resets.max())) if len(resets) else last_reset
    requests = {r[0]: r for r in [*zip(*held), *zip(*(rows[c].tolist() for c in REQUEST))]}
    lines: dict[int, list[tuple]] = {}
    for seq in sorted(seq for seq in requests if seq > last_reset):
        lines.setdefault(requests[seq][2], []).append(requests[seq])
    lines = {product: _deciding(own) for product, own in lines.items()}
    version += 1
    state.update((version, last_reset, *([r[i] for own in lines.values() for r in own] for i in range(4))))
    cart = {product: quantity for product, own in lines.items() if (quantity := _quantity(own))}
    out = [(*key, version, None, None)] + [(*key, version, p, q) for p, q in cart.items()]
    yield pd.DataFrame(out, columns=SNAPSHOT.fieldNames())


def cart_stream(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The stateful plan: requests that can change a cart, as add, set or clear, folded per account.

    Everything that the catalog and a request's own fields decide is decided before the rows reach Python.
    """
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("known"))
    op = F.when(is_reset(), "clear").when(F.col("op") == "remove", "set").when(F.col("op").isin("add", "set"), F.col("op"))
    quantity = F.when(F.col("op") == "remove", 0).otherwise(F.col("quantity"))
    rows = requests.select("seq", "user_id", "product_id", op.alias("op"), quantity.alias("quantity"))
    complete = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    rows = rows.where((F.col("op") == "clear") | (F.col("op").isNotNull() & complete)).join(known, "product_id", "left")
    rows = rows.where((F.col("op") != "add") | (F.col("known") & (F.col("quantity") >= 1))).select(
        "seq", "user_id", "op", F.coalesce("product_id", F.lit(0)).alias("product_id"), F.coalesce("quantity", F.lit(0)).alias("quantity")
    )
    return rows.groupBy("user_id").applyInPandasWithState(
        _advance, SNAPSHOT, STATE, "update", GroupStateTimeout.NoTimeout
    )


def latest_carts(snapshots: DataFrame) -> DataFrame:
    """The last snapshot of every account, without the empty-cart markers."""
    latest = snapshots.withColumn("_v", F.max("version").over(Window.partitionBy("user_id")))
    return latest.where((F.col("version") == F.col("_v")) & F.col("product_id").isNotNull()).dropDuplicates(["user_id", "product_id"])


def run_cart_state(spark: SparkSession, source_dir: str, products: DataFrame, output_dir: str,
                   checkpoint_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, SCHEMAS["cart_log"], file_glob, max_files_per_trigger)
    run_available(cart_stream(stream, products), output_dir, checkpoint_dir)
    return current_rows(spark, output_dir, SNAPSHOT, latest_carts).select("user_id", "product_id", "quantity")
