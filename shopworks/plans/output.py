"""Writing job outputs as Parquet tables under a run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopworks.session import run_dir


def output_root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or run_dir(spark, job)).rstrip("/")


def save(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``root`` and return the table read back.

    Reading back cuts the lineage: later steps start from the written files, and a lost executor only
    costs the tasks of the current step.
    """
    path = f"{root}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def grown_table(spark: SparkSession, folder: str, added: str, name: str) -> DataFrame:
    """The table ``name`` in ``folder`` together with the rows appended to it under ``added``."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    return table.unionByName(spark.read.schema(table.schema).parquet(f"{added}/{name}.parquet"))
