"""The job that prepares the store tables in ``folder`` for a load into a database with constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.operators import loading as L
from shopworks.operators.quality import FOREIGN_KEYS, missing_parents
from shopworks.plans.output import output_root
from shopworks.sources.tables import StoreTables


def prepare_database_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Judge the rows of every table and count them by outcome.

    Each table is written once, in a folder for each outcome: ``outcome=kept`` holds the rows to load, the others those
    set aside. Kept products that lost their category are marked ``uncategorised``.
    """
    t = StoreTables(spark, folder)
    root = output_root(spark, "prepare_database_load", out_dir)
    kept, counts = {}, []
    for step in L.STEPS:
        children = [name for name in step if name in FOREIGN_KEYS]
        missing = missing_parents(kept | {name: t.table(name) for name in children}, children) if children else {}
        for name in step:
            path = f"{root}/{name}.parquet"
            L.judge_rows(name, t.table(name), missing).write.mode("overwrite").partitionBy("outcome").parquet(path)
            # The schema is given, since a table without rows leaves no file to read it from.
            judged = spark.read.schema(t.table(name).schema.add("uncategorised", "boolean").add("outcome", "string")).parquet(path)
            kept[name] = judged.where(F.col("outcome") == "kept").drop("outcome", "uncategorised")
            counts.append(L.outcome_counts(name, judged))
    return reduce(DataFrame.unionByName, counts)
