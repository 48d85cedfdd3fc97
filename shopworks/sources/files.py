"""File sinks for reports: CSV with a header, and JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": ""}
# On write an empty string is quoted ("") so that it stays apart from a null (an empty field). On read
# the parser reports an unquoted empty field as the null marker and a quoted one as the empty string.
# Outer blanks belong to the text; Spark's writer would strip them.
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS, "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}


def write_csv_report(df: DataFrame, path: str, order: list[str]) -> None:
    """One CSV file with a header line, rows in ``order``; fields holding a comma, quote or line break
    are quoted with inner quotes doubled, and nulls are empty fields.

    Reports are bounded by their grouping keys (days, products), so a single writer task is enough.
    """
    one = df.repartition(1).sortWithinPartitions(*order)
    one.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("multiLine", "true").csv(path)


def write_json_lines(df: DataFrame, path: str, order: list[str]) -> None:
    """One JSON Lines file: every key in every object, nulls written as JSON null, text kept in UTF-8."""
    one = df.repartition(1).sortWithinPartitions(*order)
    one.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
