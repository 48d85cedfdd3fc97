"""Typed scans of the store tables (one Parquet file or folder per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.sources.schemas import SCHEMAS, STORE_TABLES


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; Parquet pushdown and pruning apply as usual."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_strict(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one table and fail unless every declared column is present with its declared type.

    Values are never coerced: the file's own schema is compared field by field first.
    """
    found = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in found.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return found.select(*[F.col(f.name) for f in SCHEMAS[name].fields])


class StoreTables:
    """Lazy bundle of the store tables found in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def product_images(self) -> DataFrame:
        return self.table("product_images")

    @cached_property
    def product_faqs(self) -> DataFrame:
        return self.table("product_faqs")

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @cached_property
    def cart_log(self) -> DataFrame:
        return self.table("cart_log")


def load_shop_tables(spark: SparkSession, folder: str, snapshot_dir: str) -> DataFrame:
    """Read every store table strictly, write a typed Parquet snapshot of each, report rows per table.

    The row counts are taken from the written snapshot, so the report and the snapshot always agree.
    """
    counts = []
    for name in STORE_TABLES:
        df = read_table_strict(spark, table_path(folder, name), name)
        target = f"{snapshot_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.schema(SCHEMAS[name]).parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows")
        )
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report


def read_table_jdbc(spark: SparkSession, url: str, name: str, num_partitions: int, lower_id: int, upper_id: int,
                    properties: dict[str, str] | None = None, table: str | None = None) -> DataFrame:
    """Scan one store table from a relational database in ``num_partitions`` parallel id ranges.

    Column types follow the declared schema (``customSchema``), so the result matches the Parquet scans.
    ``table`` names the database table when it differs from the store table name.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in SCHEMAS[name].fields)
    opts = {**(properties or {}), "customSchema": schema}
    df = spark.read.jdbc(url, table or name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=opts)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
