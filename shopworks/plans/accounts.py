"""Account jobs over the store tables in ``folder``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopworks.operators import accounts as A
from shopworks.operators import recommend as M
from shopworks.plans.output import output_root
from shopworks.sources.tables import StoreTables

HELD = ("accounts", "profiles", "addresses", "shop_orders", "order_lines", "reviews", "cart_log")


def export_account_data(spark: SparkSession, folder: str, user_ids: Iterable[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write everything the store holds about accounts as JSON Lines, ordered by account, and return the written rows.

    The files are compressed with gzip, since every row repeats its column names: they take a small part of the space.
    """
    t = StoreTables(spark, folder)
    tables = {name: t.table(name) for name in HELD} | {"guest_carts": spark.read.parquet(f"{folder}/guest_carts.parquet")}
    data = A.account_data(tables, user_ids)
    order = ["user_id", "table_name", "row_id"]
    path = f"{output_root(spark, 'export_account_data', out_dir)}/accounts.jsonl"
    data.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").json(path, compression="gzip")
    return spark.read.schema(data.schema).json(path)


def predict_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return A.returning_customers(StoreTables(spark, folder).shop_orders)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    t = StoreTables(spark, folder)
    return M.recommend_products(t.accounts, t.products, t.shop_orders, t.order_lines)
