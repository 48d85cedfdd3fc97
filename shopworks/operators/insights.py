"""Analyses of orders and storefront visits: reconciliation, baskets, cohorts, the checkout funnel and demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.dates import minus_days, month_key, ts_literal, wall_micros
from shopworks.functions.pricing import line_total, money_sum
from shopworks.sources.schemas import WIDE_MONEY

DAY_MICROS = 86_400_000_000
SET_ASIDE = ("no_lines", "undercharged", "overcharged")


def reconcile_orders(shop_orders: DataFrame, order_lines: DataFrame, shipping: str = "10.00") -> DataFrame:
    """Each order's total against its lines and shipping.

    ``discount`` is what was charged less than both. A coupon explains at most the goods' worth of it; anything beyond,
    or a negative one, is a wrong total.
    """
    goods = order_lines.groupBy("order_id").agg(money_sum(line_total()).alias("line_total"))
    orders = shop_orders.select(F.col("id").alias("order_id"), "total_amount").join(goods, "order_id", "left")
    total = F.coalesce("line_total", F.lit(0).cast(WIDE_MONEY))
    discount = (total + F.lit(shipping).cast("decimal(10,2)") - F.col("total_amount")).cast(WIDE_MONEY)
    outcome = (
        F.when(F.col("line_total").isNull(), "no_lines").when(discount == 0, "exact").when(discount < 0, "overcharged")
        .when(discount <= total, "discounted").otherwise("undercharged")
    )
    return orders.select("order_id", total.alias("line_total"), "total_amount", discount.alias("discount"),
                         outcome.alias("outcome"))


def bought_together(order_lines: DataFrame, k: int = 4) -> DataFrame:
    """For every product, the ``k`` others that most orders hold together with it; ties go to the smaller id.

    Pairs are counted once, smaller id first, and mirrored afterwards. The work grows with the squared number of products
    in an order, not with how often a product is sold.
    """
    items = order_lines.select("order_id", "product_id").distinct()
    other = items.withColumnRenamed("product_id", "related_id")
    pairs = items.join(other, "order_id").where(F.col("product_id") < F.col("related_id")).groupBy(
        "product_id", "related_id"
    ).agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "related_id", "orders_together"),
        F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"), "orders_together"),
    )).alias("p")).select("p.*")
    ranking = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "related_id")
    return both.withColumn("position", F.row_number().over(ranking)).where(F.col("position") <= k).select(
        "product_id", "position", "related_id", "orders_together"
    )


def customer_cohorts(shop_orders: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered, their orders and revenue.

    Orders are summed per account and month first, so later steps see an account's months, not its orders.
    """
    month = F.trunc(F.to_date("created_at"), "MM").alias("month")
    active = shop_orders.groupBy("user_id", month).agg(
        F.count(F.lit(1)).alias("n"), money_sum(F.col("total_amount")).alias("spent")
    )
    first = F.min("month").over(Window.partitionBy("user_id"))
    rows = active.withColumn("first", first).groupBy(
        month_key(F.col("first")).alias("cohort"),
        F.months_between("month", "first").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("order_count"), money_sum(F.col("spent")).alias("total_revenue"))
    # Every customer ordered in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return rows.select("cohort", "months_since", size.alias("cohort_size"), "customers", "order_count", "total_revenue")


def checkout_funnel(cart_log: DataFrame, decisions: DataFrame, checkouts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits per day, and how many of them reach a cart, an accepted coupon, a checkout and a valid one.

    A request more than ``gap_minutes`` after the account's previous one starts a visit. Requests in one time slot of
    that length always share a visit, so they are summed first, and only slots are put in order: an account that sends
    a large share of all requests has no more of them than time allows. Redelivered copies change nothing here.
    """
    gap = gap_minutes * 60_000_000
    reached = decisions.where(F.col("outcome") == "accepted").select("seq", F.lit("coupon").alias("reached")).unionByName(
        checkouts.where("valid").select("seq", F.lit("order").alias("reached"))
    )
    rows = cart_log.select("seq", "user_id", "op", wall_micros(F.col("ts")).alias("at")).join(reached, "seq", "left")
    steps = {
        "with_add": F.col("op") == "add",
        "with_coupon": F.coalesce(F.col("reached") == "coupon", F.lit(False)),
        "with_checkout": F.col("op") == "checkout",
        "with_order": F.coalesce(F.col("reached") == "order", F.lit(False)),
    }
    slots = rows.groupBy("user_id", (F.col("at") - F.pmod("at", F.lit(gap))).alias("slot")).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), *[F.bool_or(c).alias(name) for name, c in steps.items()]
    )
    order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("start") - F.lag("end").over(order) > gap, F.lit(True))
    visits = slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order)).groupBy(
        "user_id", "visit"
    ).agg(F.min("start").alias("start"), *[F.bool_or(name).alias(name) for name in steps])
    day = F.date_from_unix_date(F.floor(F.col("start") / DAY_MICROS).cast("int"))
    return visits.groupBy(day.alias("date")).agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(name).alias(name) for name in steps]
    )


# Numbers of past periods that a forecast may average, and how many periods each is tried on.
SPANS = (1, 2, 3, 6, 12)
TRIALS = 3


def forecast_demand(products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, as_of="2025-06-01 00:00:00",
                    days: int = 30) -> DataFrame:
    """Units of every product expected in the ``days`` from ``as_of`` on, and how many to reorder.

    The forecast is a product's mean over the last periods of that length. How many of them to average is decided for the
    whole store: the number that would have predicted the latest periods with the smallest absolute error. Only orders
    before ``as_of`` are read.
    """
    periods = max(SPANS) + TRIALS
    now, created = ts_literal(as_of), F.col("created_at")
    past = shop_orders.where((created < now) & (created >= minus_days(now, periods * days)))
    period = sum((created < minus_days(now, i * days)).cast("int") for i in range(1, periods))
    sold = order_lines.select("order_id", "product_id", "quantity").join(
        past.select(F.col("id").alias("order_id"), period.alias("period")), "order_id"
    ).groupBy("product_id").agg(*[
        F.sum(F.when(F.col("period") == i, F.col("quantity")).otherwise(0)).alias(f"p{i}") for i in range(periods)
    ])
    history = products.select(F.col("id").alias("product_id"), "stock").join(sold, "product_id", "left").fillna(0, [
        f"p{i}" for i in range(periods)
    ])

    def mean(start: int, span: int) -> Column:
        return sum(F.col(f"p{i}") for i in range(start, start + span)) / F.lit(float(span))

    errors = history.agg(*[
        F.sum(sum(F.abs(F.col(f"p{t}") - mean(t + 1, span)) for t in range(TRIALS))).alias(str(span)) for span in SPANS
    ]).first()
    span = min(SPANS, key=lambda n: errors[str(n)] or 0.0)
    forecast = F.greatest(mean(0, span), F.lit(0.0))
    missing = F.ceil(forecast - F.coalesce("stock", F.lit(0)))
    return history.select("product_id", forecast.alias("forecast"), "stock",
                          F.greatest(missing, F.lit(0)).cast("bigint").alias("reorder"))


def orders_by_day(shop_orders: DataFrame, order_lines: DataFrame, first_new_id: int) -> DataFrame:
    """Orders, revenue and units per calendar day; orders from ``first_new_id`` on count as new."""
    units = order_lines.groupBy(F.col("order_id").alias("id")).agg(F.sum("quantity").alias("units"))
    return shop_orders.select("id", "total_amount", F.to_date("created_at").alias("date")).join(units, "id", "left").groupBy(
        "date"
    ).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum(F.col("total_amount")).alias("total_revenue"),
        F.count_if(F.col("id") >= first_new_id).alias("new_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )
