"""Sales, order and inventory reports over the order tables.

Every report is one declarative plan: filters reach the Parquet scans, lines are aggregated per key
before they meet the (smaller) product table, and top-k reports sort only inside ``TakeOrderedAndProject``.
Money sums are exact decimal(20,2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.dates import minus_days, minus_months, month_key, month_label, ts_literal
from shopworks.functions.images import NO_IMAGE
from shopworks.functions.joins import small_side
from shopworks.functions.pricing import line_total, money_sum
from shopworks.sources.schemas import WIDE_MONEY

DONE: tuple[str, ...] = ("delivered",)


def _zero() -> Column:
    return F.lit(0).cast(WIDE_MONEY)


def _ranked(df: DataFrame, order: list[Column], k: int, position_type: str = "int") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``; the sort runs as a top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast(position_type))


def _in_range(ts: Column, start, end) -> Column:
    return (ts >= ts_literal(start)) & (ts <= ts_literal(end))


def table_counts(shop_orders: DataFrame, accounts: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in (
            ("shop_orders", shop_orders), ("accounts", accounts), ("categories", categories), ("products", products)
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_kpis(shop_orders: DataFrame, done: Sequence[str] = DONE) -> DataFrame:
    """All-time order count and revenue (cancelled included), pending and completed counts, in one scan."""
    return shop_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(money_sum(F.col("total_amount")), _zero()).alias("total_revenue"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"),
        F.count_if(F.col("status").isin(*done)).alias("completed_orders"),
    )


def trailing_order_stats(
    shop_orders: DataFrame, as_of="2025-07-01 00:00:00", days: int = 30, done: Sequence[str] = DONE
) -> DataFrame:
    """Order measures for ``created_at >= as_of - days``, with no upper bound; zeros when nothing counts."""
    recent = shop_orders.where(F.col("created_at") >= minus_days(ts_literal(as_of), days))
    return recent.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("status") == "pending").alias("pending_orders"),
        F.count_if(F.col("status").isin(*done)).alias("completed_orders"),
        F.coalesce(money_sum(F.col("total_amount")), _zero()).alias("total_revenue"),
    )


def sales_summary(shop_orders: DataFrame, start="2025-01-01 00:00:00", end="2025-06-30 23:59:59") -> DataFrame:
    """Count, revenue and average order value; the range applies only when both ends are given."""
    orders = shop_orders
    if start is not None and end is not None:
        orders = orders.where(_in_range(F.col("created_at"), start, end))
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(money_sum(F.col("total_amount")), _zero()).alias("total_revenue"),
    )
    return agg.select(
        "total_orders",
        "total_revenue",
        F.coalesce(
            F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double")), F.lit(0.0)
        ).alias("average_order_value"),
    )


def daily_sales(shop_orders: DataFrame, start="2025-01-01 00:00:00", end="2025-07-01 00:00:00") -> DataFrame:
    """Orders and revenue per calendar day for ``start <= created_at <= end``, any status, in date order."""
    orders = shop_orders
    if start is not None and end is not None:
        orders = orders.where(_in_range(F.col("created_at"), start, end))
    return (
        orders.groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("order_count"), money_sum(F.col("total_amount")).alias("total_revenue"))
        .orderBy("date")
    )


def monthly_sales(shop_orders: DataFrame, as_of="2025-06-15 12:00:00", months: int = 6) -> DataFrame:
    """Revenue per calendar month since ``as_of`` minus ``months`` months (mid-month cut-off), newest first."""
    orders = shop_orders.where(F.col("created_at") >= minus_months(ts_literal(as_of), months))
    agg = orders.groupBy(
        F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).agg(money_sum(F.col("total_amount")).alias("total"))
    return agg.select(
        "year", "month", "total", month_label(F.col("year"), F.col("month")).alias("label")
    ).orderBy(F.desc("year"), F.desc("month"))


def dashboard_monthly_sales(shop_orders: DataFrame, n: int = 6, latest: bool = False) -> DataFrame:
    """Revenue per 'YYYY-MM' for the ``n`` earliest (or latest) months with orders, ascending."""
    monthly = shop_orders.groupBy(month_key(F.col("created_at")).alias("month")).agg(
        money_sum(F.col("total_amount")).alias("revenue")
    )
    picked = monthly.orderBy(F.desc("month") if latest else F.asc("month")).limit(n)
    return picked.select(
        F.row_number().over(Window.orderBy("month")).cast("int").alias("position"), "month", "revenue"
    )


def sales_by_category(
    categories: DataFrame, products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame
) -> DataFrame:
    """Distinct orders, units and line revenue per existing category, cancelled and null-status orders excluded.

    Lines are first summed per order and category. Where lines meet their orders by a shuffle they already lie together
    by order, so that these sums need no other, and an order then counts once for each category.
    """
    live_orders = shop_orders.where(F.col("status").isNotNull() & (F.col("status") != "cancelled")).select(
        F.col("id").alias("order_id")
    )
    product_category = products.where(F.col("category_id").isNotNull()).select(
        F.col("id").alias("product_id"), "category_id"
    ).join(small_side(categories.select(F.col("id").alias("category_id"), "name")), "category_id")
    lines = order_lines.select("order_id", "product_id", "quantity", "price").join(small_side(product_category), "product_id")
    per_order = lines.join(live_orders, "order_id", "left_semi").groupBy("order_id", "category_id", "name").agg(
        F.sum("quantity").alias("_quantity"), money_sum(line_total()).alias("_revenue")
    )
    per_category = per_order.groupBy("category_id", "name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        money_sum(F.col("_revenue")).alias("total_revenue"),
    )
    return per_category.orderBy(F.desc("total_revenue"), "category_id")


def _done_lines(order_lines: DataFrame, shop_orders: DataFrame, done: Sequence[str]) -> DataFrame:
    done_orders = shop_orders.where(F.col("status").isin(*done)).select(F.col("id").alias("order_id"))
    return order_lines.join(done_orders, "order_id", "left_semi")


def product_monthly_sales(
    order_lines: DataFrame, shop_orders: DataFrame, as_of="2025-07-01 00:00:00", months: int = 6,
    done: Sequence[str] = DONE,
) -> DataFrame:
    """Units and revenue per product and order month, fulfilled orders since the cut-off, oldest first."""
    orders = shop_orders.where(
        F.col("status").isin(*done) & (F.col("created_at") >= minus_months(ts_literal(as_of), months))
    ).select(F.col("id").alias("order_id"), F.year("created_at").alias("year"), F.month("created_at").alias("month"))
    lines = order_lines.select("order_id", "product_id", "quantity", "price").join(orders, "order_id")
    return (
        lines.groupBy("product_id", "year", "month")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"), money_sum(line_total()).alias("total_revenue"))
        .orderBy("year", "month", "product_id")
    )


def product_sales_totals(
    products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, done: Sequence[str] = DONE
) -> DataFrame:
    """All-time fulfilled units and revenue for every product; null for a product never sold."""
    sold = _done_lines(order_lines, shop_orders, done).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"), money_sum(line_total()).alias("total_revenue")
    )
    return products.select(F.col("id").alias("product_id")).join(sold, "product_id", "left")


def user_role_stats(accounts: DataFrame) -> DataFrame:
    return accounts.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("role") == "admin").alias("admins"),
        F.count_if(F.col("role") == "user").alias("customers"),
    )


def _filtered_orders(shop_orders: DataFrame, start, end, status: str | None) -> DataFrame:
    orders = shop_orders.where(_in_range(F.col("created_at"), start, end))
    if status is not None:
        orders = orders.where(F.col("status") == status)
    return orders


def filtered_sales(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, start="2025-01-01 00:00:00",
    end="2025-07-01 00:00:00", category_id: int | None = None, status: str | None = None,
) -> DataFrame:
    """Order totals per month for orders in range, of a status, and holding a line of a category.

    The category test is a semi join, so an order counts once however many of its lines match.
    """
    orders = _filtered_orders(shop_orders, start, end, status)
    if category_id is not None:
        in_category = products.where(F.col("category_id") == category_id).select(F.col("id").alias("product_id"))
        matching = order_lines.select("order_id", "product_id").join(small_side(in_category), "product_id", "left_semi")
        orders = orders.join(matching.select(F.col("order_id").alias("id")), "id", "left_semi")
    return (
        orders.groupBy(month_key(F.col("created_at")).alias("month"))
        .agg(money_sum(F.col("total_amount")).alias("total"))
        .orderBy("month")
    )


def account_summary(accounts: DataFrame, shop_orders: DataFrame) -> DataFrame:
    counts = shop_orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    return accounts.select(F.col("id").alias("user_id"), F.to_date("created_at").alias("member_since")).join(
        counts, "user_id", "left"
    ).select("user_id", "member_since", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))


def top_products_by_lines(products: DataFrame, order_lines: DataFrame, k: int = 4) -> DataFrame:
    """Products ranked by the number of lines naming them, any status; unsold products count 0."""
    counts = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    scored = products.select(F.col("id").alias("product_id"), "name").join(counts, "product_id", "left").select(
        "product_id", "name", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")
    )
    return _ranked(scored, [F.desc("line_count"), F.asc("product_id")], k).select(
        "position", "product_id", "name", "line_count"
    )


def top_selling_products(
    products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, k: int = 5, done: Sequence[str] = DONE
) -> DataFrame:
    """Units sold and distinct orders per product over fulfilled orders, top ``k`` by units.

    Orders are counted for the ``k`` best products only.
    """
    lines = _done_lines(order_lines, shop_orders, done)
    sold = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    scored = sold.join(products.select(F.col("id").alias("product_id"), "name", "image_url"), "product_id")
    best = _ranked(scored, [F.desc("total_quantity"), F.asc("product_id")], k)
    orders = lines.join(F.broadcast(best.select("product_id")), "product_id").groupBy("product_id").agg(
        F.countDistinct("order_id").alias("order_count")
    )
    return best.join(orders, "product_id").orderBy("position").select(
        "position", "product_id", "name", "image_url", "total_quantity", "order_count"
    )


def top_products(products: DataFrame, order_lines: DataFrame, k: int = 5) -> DataFrame:
    """Units sold per existing product in any order, with line count, revenue and a default image."""
    sold = order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_sum(line_total()).alias("total_revenue"),
    )
    scored = sold.join(
        products.select(
            F.col("id").alias("product_id"), "name", F.coalesce("image_url", F.lit(NO_IMAGE)).alias("image")
        ),
        "product_id",
    )
    return _ranked(scored, [F.desc("total_quantity"), F.asc("product_id")], k).select(
        "position", "product_id", "name", "image", "total_orders", "total_quantity", "total_revenue"
    )


def top_products_in_range(
    products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, start="2025-06-01 00:00:00",
    end="2025-07-01 00:00:00", k: int = 5,
) -> DataFrame:
    in_range = shop_orders.where(_in_range(F.col("created_at"), start, end)).select(F.col("id").alias("order_id"))
    sold = order_lines.join(in_range, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    scored = sold.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    return _ranked(scored, [F.desc("total_quantity"), F.asc("product_id")], k).select(
        "position", "product_id", "name", "total_quantity"
    )


def filtered_products(
    products: DataFrame, order_lines: DataFrame, shop_orders: DataFrame, start="2025-01-01 00:00:00",
    end="2025-07-01 00:00:00", category_id: int | None = None, status: str | None = None,
) -> DataFrame:
    """Units per product for lines of filtered orders, the category tested on each line's own product."""
    orders = _filtered_orders(shop_orders, start, end, status).select(F.col("id").alias("order_id"))
    sold = order_lines.join(orders, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity")
    )
    catalog = products
    if category_id is not None:
        catalog = catalog.where(F.col("category_id") == category_id)
    return (
        sold.join(catalog.select(F.col("id").alias("product_id"), "name"), "product_id")
        .select("product_id", "name", "total_quantity")
        .orderBy(F.desc("total_quantity"), "product_id")
    )


def profile_name(profiles: DataFrame) -> DataFrame:
    """``user_id -> customer name``: first and last name with one space, or 'Guest' if either is null."""
    one_each = profiles.groupBy("user_id").agg(F.min_by(F.struct("first_name", "last_name"), "id").alias("p"))
    return one_each.select(
        "user_id", F.concat(F.col("p.first_name"), F.lit(" "), F.col("p.last_name")).alias("profile_name")
    )


def recent_orders(
    shop_orders: DataFrame, accounts: DataFrame, profiles: DataFrame, k: int = 5, name_from: str = "username"
) -> DataFrame:
    """The ``k`` newest orders (limit first, then the lookups) with username or profile name."""
    order = [F.desc("created_at"), F.asc("id")]
    top = _ranked(shop_orders, order, k)
    if name_from == "profile":
        named = top.join(small_side(profile_name(profiles).join(top.select("user_id"), "user_id", "left_semi")),
                         "user_id", "left")
        customer = F.coalesce(F.col("profile_name"), F.lit("Guest"))
    else:
        users = accounts.select(F.col("id").alias("user_id"), "username").join(top.select("user_id"), "user_id", "left_semi")
        named = top.join(small_side(users), "user_id", "left")
        customer = F.col("username")
    return named.select(
        "position", F.col("id").alias("order_id"), "user_id", customer.alias("customer"), "total_amount", "status",
        "created_at",
    ).orderBy("position")


def recent_orders_with_items(
    shop_orders: DataFrame, accounts: DataFrame, order_lines: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """The ``k`` newest orders with username, line count and product names in line id order."""
    top = _ranked(shop_orders, [F.desc("created_at"), F.asc("id")], k).select(
        "position", F.col("id").alias("order_id"), "user_id", "total_amount"
    )
    lines = order_lines.select(F.col("id").alias("line_id"), "order_id", "product_id").join(
        F.broadcast(top.select("order_id")), "order_id", "left_semi"
    )
    named = lines.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "left")
    per_order = named.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.array_sort(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("line_id", "name")))).alias("names"),
    )
    users = accounts.select(F.col("id").alias("user_id"), "username").join(
        F.broadcast(top.select("user_id")), "user_id", "left_semi"
    )
    out = top.join(per_order, "order_id", "left").join(users, "user_id", "left")
    names = F.array_join(F.transform("names", lambda x: x["name"]), ", ")
    return out.select(
        "position", "order_id", F.coalesce("username", F.lit("Guest")).alias("customer_name"),
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.when(F.coalesce(F.size("names"), F.lit(0)) > 0, names).otherwise(F.lit("No products")).alias("product_names"),
        "total_amount",
    ).orderBy("position")
