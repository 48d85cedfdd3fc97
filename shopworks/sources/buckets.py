"""Orders and their lines as catalog tables in buckets of the order id, so that joining them needs no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.session import run_dir
from shopworks.sources.tables import StoreTables

#: The column that holds the order id, by table.
ORDER_ID = {"shop_orders": "id", "order_lines": "order_id"}


def save_in_buckets(spark: SparkSession, folder: str, prefix: str, buckets: int = 1024, out_dir: str | None = None) -> None:
    """Write both tables of ``folder`` in ``buckets`` buckets, as the catalog tables ``<prefix>_shop_orders`` and
    ``<prefix>_order_lines``; fails if these exist. One task writes a bucket, so choose enough of them: a bucket
    should stay below about 1 GB."""
    root = (out_dir or run_dir(spark, "order-buckets")).rstrip("/")
    for name, column in ORDER_ID.items():
        rows = StoreTables(spark, folder).table(name).repartition(buckets, column)
        rows.write.bucketBy(buckets, column).sortBy(column).option("path", f"{root}/{name}").saveAsTable(f"{prefix}_{name}")


class BucketedTables(StoreTables):
    """The store tables of ``folder``, but orders and lines from the catalog tables that ``save_in_buckets`` wrote."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        super().__init__(spark, folder)
        self.prefix = prefix

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}_{name}") if name in ORDER_ID else super().table(name)
