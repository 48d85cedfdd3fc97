"""What the store holds about each account, and how likely its customers are to order again."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.dates import ts_literal, wall_micros
from shopworks.functions.joins import small_side
from shopworks.operators.carts import requests

DAY_MICROS = 86_400_000_000


def account_data(tables: dict[str, DataFrame], user_ids: Iterable[int] | None = None) -> DataFrame:
    """One row for each stored row about an account, with all its columns as a JSON object in ``record``.

    ``tables`` are accounts, the tables with a ``user_id``, and ``order_lines``, which belong to the accounts of their
    orders. Redelivered requests of ``cart_log`` count once. Rows of no existing account are left out. ``user_ids``
    restricts the result to some accounts.
    """
    def asked(rows: DataFrame, column: str) -> DataFrame:
        return rows if user_ids is None else rows.where(F.col(column).isin(list(user_ids)))

    def records(name: str, rows: DataFrame, user: str, key: str = "id") -> DataFrame:
        record = F.to_json(F.struct(*tables[name].columns), {"ignoreNullFields": "false"})
        return asked(rows, user).select(F.col(user).alias("user_id"), F.lit(name).alias("table_name"), F.col(key).alias("row_id"), record.alias("record"))

    orders = asked(tables["shop_orders"], "user_id").select(F.col("id").alias("order_id"), F.col("user_id").alias("_owner"))
    parts = [records("accounts", tables["accounts"], "id"), records("order_lines", tables["order_lines"].join(orders, "order_id"), "_owner")]
    for name in sorted(set(tables) - {"accounts", "order_lines"}):
        log = name == "cart_log"
        parts.append(records(name, requests(asked(tables[name], "user_id")) if log else tables[name], "user_id", "seq" if log else "id"))
    known = asked(tables["accounts"], "id").select(F.col("id").alias("user_id")).distinct()
    return reduce(DataFrame.unionByName, parts).join(small_side(known), "user_id", "left_semi")


def returning_customers(shop_orders: DataFrame, as_of="2025-06-01 00:00:00", days: int = 30, periods: int = 6, weight: int = 50) -> DataFrame:
    """The probability that each customer orders again within ``days`` after ``as_of``, from orders before it only.

    Time is cut into periods of ``days`` before ``as_of``. At the start of each of the last ``periods`` periods, customers
    are grouped by how many orders they had placed, how long ago the last one and the first one were, in powers of
    two; the share of a group that ordered in the period that followed is what its members are given now. Shares of
    small groups lean towards those of all customers with as many orders, and these towards the overall share, as if
    ``weight`` more customers had behaved that way.
    """
    age = wall_micros(ts_literal(as_of)) - wall_micros(F.col("created_at"))
    slots = shop_orders.where(F.col("user_id").isNotNull() & (age > 0)).groupBy(
        "user_id", F.floor((age - 1) / F.lit(days * DAY_MICROS)).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    # At the start of period k - 1, orders of slot k and older are known; slot k - 1 tells who came back.
    seen = slots.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.least(F.col("slot") + 1, F.lit(periods).cast("long")))))
    past = F.col("slot") >= F.col("start")

    def power(x: Column) -> Column:
        return F.floor(F.log2(x + 1)).cast("int")

    customers = seen.groupBy("user_id", "start").agg(
        F.sum(F.when(past, F.col("n"))).alias("orders"), F.min(F.when(past, F.col("slot") - F.col("start"))).alias("last"),
        F.max(F.when(past, F.col("slot") - F.col("start"))).alias("first"), F.max((~past).cast("int")).alias("returned"),
    ).where(F.col("orders").isNotNull()).select(
        "user_id", "start", "returned", power(F.col("orders")).alias("orders"), power(F.col("last")).alias("last"), power(F.col("first")).alias("first"))
    known = customers.where(F.col("start") > 0)
    group = ["orders", "last", "first"]
    cells = known.groupBy(*group).agg(F.sum("returned").alias("back"), F.count(F.lit(1)).alias("n"))
    by_orders = cells.groupBy("orders").agg(F.sum("back").alias("back_o"), F.sum("n").alias("n_o"))
    overall = cells.agg(((F.coalesce(F.sum("back"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("share"))
    # These tables have a row for each power of two at most, so their size doesn't grow with the orders.
    now = customers.where(F.col("start") == 0).join(F.broadcast(cells), group, "left").join(F.broadcast(by_orders), "orders", "left").join(
        F.broadcast(overall), F.lit(True))

    def leaning(back: str, n: str, towards: Column) -> Column:
        return (F.coalesce(back, F.lit(0)) + weight * towards) / (F.coalesce(n, F.lit(0)) + weight)

    return now.select("user_id", leaning("back", "n", leaning("back_o", "n_o", F.col("share"))).alias("probability"))
