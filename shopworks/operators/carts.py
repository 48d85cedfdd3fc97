"""Carts from the storefront request log.

Every account's requests apply in ``seq`` order. A ``clear``, and a checkout with a payment method and an
address, empty the cart; such requests cut an account's log into independent *segments*. Each row is
tagged with the ``seq`` of the reset that ends its segment (null for the open, final segment), so

* the final cart is the fold of the open segment, and
* the cart just before a clearing checkout ``c`` is the fold of the segment that ``c`` ends.

Inside a segment, a (user, product) line has a closed form: after the last deletion (``remove`` or a
``set`` to <= 0) the line exists once an ``add`` arrives; the last positive ``set`` replaces the
quantity only if an ``add`` came before it; later adds are summed. That is two aggregations and one
join, with no per-account ordering at all. Only the add-to-cart limits need a true sequential replay,
and that replay runs per segment.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.functions.pricing import final_price, money_sum
from shopworks.functions.shipping import by_value
from shopworks.operators.sequence import next_marker_seq
from shopworks.sources.schemas import WIDE_MONEY

LINE_LIMIT = 99
CART_LIMIT = 999
ITEM_OPS = ("add", "set", "remove")
CART_OPS = ("add", "set", "remove", "clear", "checkout")
_OPEN_TAG = -(1 << 62)

by_value(__name__)


def requests(cart_log: DataFrame) -> DataFrame:
    """One row per request: rows sharing a ``seq`` are redelivered copies."""
    return cart_log.dropDuplicates(["seq"])


def clearing_checkout() -> Column:
    """A checkout that empties the cart: a payment method that is neither null nor empty, and an address."""
    pm = F.col("payment_method")
    return (F.col("op") == "checkout") & pm.isNotNull() & (pm != "") & F.col("shipping_address").isNotNull()


def is_reset() -> Column:
    return (F.col("op") == "clear") | clearing_checkout()


def segmented(reqs: DataFrame) -> DataFrame:
    """Cart requests with ``seg``: the seq of the next reset at or after each row (null if none).

    Redelivered copies can't change a segment, so ``reqs`` may still hold them.
    """
    rows = reqs.where(F.col("op").isin(*CART_OPS))
    return next_marker_seq(rows, ["user_id"], "seq", is_reset(), "seg")


def open_segment(reqs: DataFrame) -> DataFrame:
    """Cart requests after each account's last reset, with a null ``seg`` (cheaper than ``segmented``)."""
    rows = reqs.where(F.col("op").isin(*CART_OPS))
    last = rows.where(is_reset()).groupBy("user_id").agg(F.max("seq").alias("_last_reset"))
    return (
        rows.join(last, "user_id", "left")
        .where(F.col("_last_reset").isNull() | (F.col("seq") > F.col("_last_reset")))
        .drop("_last_reset")
        .withColumn("seg", F.lit(None).cast("bigint"))
    )


def fold_lines(seg_rows: DataFrame, products: DataFrame) -> DataFrame:
    """``(user_id, seg, product_id, quantity)`` for every line alive at the end of its segment.

    Only adds are summed, so only their redelivered copies are dropped; edits are looked up by highest seq.
    """
    key = ["user_id", "seg", "product_id"]
    # The open segment's null tag becomes a sentinel so that equi-joins on the key match it.
    items = seg_rows.where(F.col("op").isin(*ITEM_OPS) & F.col("product_id").isNotNull()).select(
        "user_id", F.coalesce(F.col("seg"), F.lit(_OPEN_TAG)).alias("seg"), "product_id", "seq", "op", "quantity"
    )
    deletion = (F.col("op") == "remove") | ((F.col("op") == "set") & (F.col("quantity") <= 0))
    positive_set = (F.col("op") == "set") & (F.col("quantity") > 0)
    edits = items.where(deletion | positive_set).groupBy(*key).agg(
        F.max(F.when(deletion, F.col("seq"))).alias("_del"),
        F.max(F.struct(F.col("seq"), positive_set.alias("is_set"), F.col("quantity"))).alias("_last"),
    ).select(
        *key,
        F.col("_del"),
        F.when(F.col("_last.is_set"), F.col("_last.seq")).alias("_set_seq"),
        F.when(F.col("_last.is_set"), F.col("_last.quantity")).alias("_set_qty"),
    )
    known = products.select(F.col("id").alias("product_id"))
    adds = items.where((F.col("op") == "add") & (F.col("quantity") >= 1)).join(known, "product_id", "left_semi")
    joined = adds.join(edits, key, "left").where(F.col("_del").isNull() | (F.col("seq") > F.col("_del")))
    joined = joined.dropDuplicates([*key, "seq"])
    s = F.col("_set_seq")
    per_line = joined.groupBy(*key, "_set_seq", "_set_qty").agg(
        F.count_if(s.isNotNull() & (F.col("seq") < s)).alias("_adds_before_set"),
        F.sum(F.when(s.isNull() | (F.col("seq") > s), F.col("quantity")).otherwise(F.lit(0))).alias("_after_set"),
        F.sum("quantity").alias("_all"),
    )
    qty = F.when(F.col("_adds_before_set") > 0, F.col("_set_qty") + F.col("_after_set")).otherwise(F.col("_all"))
    return per_line.select(
        "user_id",
        F.when(F.col("seg") != _OPEN_TAG, F.col("seg")).alias("seg"),
        "product_id",
        qty.cast("int").alias("quantity"),
    )


def apply_cart_commands(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    """Final stored cart of every account, without the add-to-cart limits."""
    lines = fold_lines(open_segment(cart_log), products)
    return lines.select("user_id", "product_id", "quantity")


def segment_lines(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    """Lines at the end of every segment: ``seg`` null is the current cart, otherwise the cart just
    before the reset with that seq."""
    return fold_lines(segmented(cart_log), products)


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with product name, image, stock and the live effective price."""
    catalog = products.select(
        F.col("id").alias("product_id"), "name", "image_url", "stock", final_price().alias("price")
    )
    return lines.join(catalog, "product_id")


def cart_lines(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    return priced_lines(apply_cart_commands(cart_log, products), products).select(
        "user_id", "product_id", "quantity", "name", "image_url", "stock", "price"
    )


def cart_totals(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Subtotal at the effective price, units and lines for every account (zeros for an empty cart)."""
    per_user = lines.groupBy("user_id").agg(
        money_sum(F.col("price") * F.col("quantity")).alias("subtotal"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return accounts.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("subtotal", F.lit(0).cast(WIDE_MONEY)).alias("subtotal"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def quote(subtotal: Column, discount_type: Column, discount_value: Column, shipping: Column) -> tuple[Column, Column]:
    """``(discount, total)``: the exact discount is capped at the subtotal, shipping is never discounted,
    and each result is rounded once to cents, halves up."""
    exact = (
        F.when(discount_type == "percent", subtotal * discount_value / F.lit(100))
        .when(discount_type == "fixed", discount_value)
        .otherwise(F.lit(0))
    )
    capped = F.least(F.coalesce(exact, F.lit(0)), subtotal)
    discount = F.round(capped, 2).cast(WIDE_MONEY)
    total = F.round(subtotal + shipping - capped, 2).cast(WIDE_MONEY)
    return discount, total


def cart_quotes(totals: DataFrame, applied: DataFrame, shipping: str = "10.00") -> DataFrame:
    ship = F.lit(shipping).cast("decimal(10,2)")
    joined = totals.join(applied.select("user_id", "discount_type", "discount_value"), "user_id", "left")
    discount, total = quote(F.col("subtotal"), F.col("discount_type"), F.col("discount_value"), ship)
    return joined.select("user_id", "subtotal", discount.alias("discount"), ship.alias("shipping"),
                         total.alias("total"))


def merge_carts(account_lines: DataFrame, guest_lines: DataFrame) -> DataFrame:
    """Merge guest session lines into account carts at login: quantities add up on a matching product,
    other lines are inserted. No cap or stock check applies."""
    both = account_lines.select("user_id", "product_id", "quantity").unionByName(
        guest_lines.select("user_id", "product_id", "quantity")
    )
    return both.groupBy("user_id", "product_id").agg(F.sum("quantity").alias("quantity"))


CHECKOUT_MESSAGES = ("Payment method is required", "Shipping address is required", "Cart is empty")


def validate_checkouts(cart_log: DataFrame, products: DataFrame, seg_lines: DataFrame | None = None) -> DataFrame:
    """Every checkout request judged on payment method, address and the cart just before it."""
    if seg_lines is None:
        seg_lines = segment_lines(cart_log, products)
    filled = seg_lines.where(F.col("seg").isNotNull()).select(F.col("seg").alias("seq")).distinct().withColumn(
        "_has_lines", F.lit(True)
    )
    checkouts = requests(cart_log.where(F.col("op") == "checkout")).select(
        "seq", "user_id", "payment_method", "shipping_address"
    )
    pm = F.col("payment_method")
    message = (
        F.when(pm.isNull() | (pm == ""), F.lit(CHECKOUT_MESSAGES[0]))
        .when(F.col("shipping_address").isNull(), F.lit(CHECKOUT_MESSAGES[1]))
        .when(F.col("_has_lines").isNull(), F.lit(CHECKOUT_MESSAGES[2]))
    )
    return checkouts.join(filled, "seq", "left").select(
        "seq", "user_id", message.isNull().alias("valid"), message.alias("message")
    )


VERDICT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("seg", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("available", T.IntegerType()),
])


def _replay_partition(batches):
    """Replay sorted (user_id, seg, seq) rows under the add-to-cart rules.

    Rows arrive grouped by segment and ordered by seq; only the current segment's cart is held. Adds stop
    at the cart limit, so it has at most 999 lines. Batches stream through, so no group is collected.
    """
    names = VERDICT_SCHEMA.fieldNames()
    key = None
    cart: dict[int, int] = {}
    units = 0
    pending: list[tuple] = []

    def close(k):
        for pid, qty in cart.items():
            pending.append(("line", None, k[0], k[1], pid, qty, None, None))

    for batch in batches:
        for r in batch.itertuples(index=False):
            seg = None if pd.isna(r.seg) else int(r.seg)
            k = (int(r.user_id), seg)
            if k != key:
                if key is not None:
                    close(key)
                key, cart, units = k, {}, 0
            op = r.op
            pid = None if pd.isna(r.product_id) else int(r.product_id)
            qty = None if pd.isna(r.quantity) else int(r.quantity)
            if op == "add":
                held = cart.get(pid, 0) if pid is not None else 0
                available = None
                if pid is None or not bool(r.known):
                    verdict = "unknown_product"
                elif qty is None or qty < 1:
                    verdict = "invalid_quantity"
                elif held + qty > LINE_LIMIT:
                    verdict = "line_limit"
                elif units + qty > CART_LIMIT:
                    verdict = "cart_limit"
                elif int(r.stock) < held + qty:
                    verdict = "out_of_stock"
                    available = int(r.stock) - held
                elif float(r.price) < 0:
                    verdict = "negative_price"
                else:
                    verdict = "accepted"
                    cart[pid] = held + qty
                    units += qty
                pending.append(("verdict", int(r.seq), k[0], seg, pid, qty, verdict, available))
            elif op == "set" and pid is not None and qty is not None and pid in cart:
                units -= cart[pid]
                if qty <= 0:
                    del cart[pid]
                else:
                    cart[pid] = qty
                    units += qty
            elif op == "remove" and pid is not None and pid in cart:
                units -= cart.pop(pid)
        if len(pending) >= 10000:
            yield pd.DataFrame(pending, columns=names)
            pending = []
    if key is not None:
        close(key)
    if pending:
        yield pd.DataFrame(pending, columns=names)


def replay_cart_requests(cart_log: DataFrame, products: DataFrame) -> DataFrame:
    """Add verdicts and end-of-segment lines under the store's limits.

    Each segment (between resets) is replayed in seq order, because every verdict depends on the adds
    accepted before it in that cart. Segments are independent: rows are hash-partitioned by
    (user_id, seg), sorted inside each partition, and streamed through ``mapInPandas``, so a busy
    account's log spreads over many partitions and nothing is gathered per group.
    """
    rows = segmented(requests(cart_log)).where(F.col("op").isin(*ITEM_OPS))
    catalog = products.select(F.col("id").alias("product_id"), "stock", "price", F.lit(True).alias("known"))
    rows = rows.join(catalog, "product_id", "left").select(
        "seq", "user_id", "seg", "op", "product_id", "quantity", "stock",
        F.col("price").cast("double").alias("price"), F.coalesce("known", F.lit(False)).alias("known"),
    )
    ordered = rows.repartition("user_id", "seg").sortWithinPartitions("user_id", "seg", "seq")
    return ordered.mapInPandas(_replay_partition, VERDICT_SCHEMA)


def check_cart_additions(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "verdict").select("seq", "user_id", "product_id", "verdict", "available")


def apply_cart_requests(replayed: DataFrame) -> DataFrame:
    return replayed.where((F.col("kind") == "line") & F.col("seg").isNull()).select(
        "user_id", "product_id", "quantity"
    )
