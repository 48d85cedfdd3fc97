"""Product suggestions for every account, from what was bought together before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.dates import ts_literal
from shopworks.operators.insights import bought_together
from shopworks.session import shared_dir


def recommend_products(accounts: DataFrame, products: DataFrame, shop_orders: DataFrame, order_lines: DataFrame,
                       as_of="2025-06-01 00:00:00", k: int = 10, related: int = 20, weight: int = 100) -> DataFrame:
    """The ``k`` products that each account is most likely to order next, learned from orders before ``as_of``.

    A product scores by the share of orders it is in, as told by its units sold. To that comes, as a mean over the
    products that the account has bought, how much more often it was ordered together with these. The ``related``
    products most often bought with each are looked at. Rare products count less, as if each had been in ``weight``
    more orders without telling anything. Accounts without orders get the products with most units sold.
    """
    shared_dir(accounts.sparkSession)
    orders = shop_orders.where(F.col("created_at") < ts_literal(as_of)).select(F.col("id").alias("order_id"), "user_id")
    sold = order_lines.select("order_id", "product_id", "quantity").join(orders, "order_id").checkpoint()
    existing = products.select(F.col("id").alias("product_id")).distinct()
    # Counted per order and product first, so that a best seller's orders spread over many tasks.
    per_product = sold.groupBy("product_id", "order_id").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")).groupBy(
        "product_id").agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders")).checkpoint()
    totals = per_product.agg(F.sum("lines").alias("lines"), F.sum("units").alias("units")).first()
    n_orders = sold.select("order_id").distinct().count()
    per_unit = totals["lines"] / (totals["units"] * n_orders) if totals["units"] else 0.0
    rated = existing.join(per_product, "product_id", "left").select(
        "product_id", (F.coalesce("units", F.lit(0)) * F.lit(per_unit)).alias("share"), F.coalesce("units", F.lit(0)).alias("units"))

    pairs = bought_together(sold, related).join(per_product.select("product_id", "orders"), "product_id").join(
        rated.select(F.col("product_id").alias("related_id"), "share"), "related_id")
    more = (F.col("orders_together") - F.col("orders") * F.col("share")) / (F.col("orders") + weight)
    pairs = pairs.select("product_id", "related_id", "share", more.alias("more"))

    users = accounts.select(F.col("id").alias("user_id")).distinct()
    own = sold.select("user_id", "product_id").distinct().join(users, "user_id", "left_semi")
    counts = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("bought"))
    near = own.join(pairs, "product_id").select("user_id", F.col("related_id").alias("product_id"), "share", "more")
    best = rated.orderBy(F.desc("units"), "product_id").limit(k).select("product_id", "share").collect()  # k rows
    if not best:
        return users.limit(0).select("user_id", F.lit(0).alias("position"), F.lit(0).cast("bigint").alias("product_id"))
    everyone = users.withColumn("best", F.explode(F.array(*[
        F.struct(F.lit(r["product_id"]).cast("bigint").alias("product_id"), F.lit(float(r["share"])).alias("share")) for r in best
    ]))).select("user_id", "best.product_id", "best.share", F.lit(0.0).alias("more"))
    scored = near.unionByName(everyone).groupBy("user_id", "product_id").agg(F.max("share").alias("share"), F.sum("more").alias("more")).join(
        counts, "user_id", "left")
    score = F.col("share") + F.col("more") / F.coalesce("bought", F.lit(1))
    ranking = Window.partitionBy("user_id").orderBy(score.desc(), "product_id")
    return scored.withColumn("position", F.row_number().over(ranking)).where(F.col("position") <= k).select("user_id", "position", "product_id")
