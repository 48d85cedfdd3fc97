"""Tables kept in ranges of their ids, so that a change set rewrites only the ranges that it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from shopworks.session import run_dir

RANGE = "id_range"
LIVE = "is_live"


class RangedTable:
    """A Parquet folder with one subfolder for each ``rows_per_range`` consecutive ids.

    Ids are unique, so a range holds at most that many rows and is written by one task. Rows without an id have a
    range of their own, which no change touches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, rows_per_range: int = 1_000_000):
        self.spark, self.path, self.schema, self.rows_per_range = spark, path, schema, rows_per_range

    def create(self, rows: DataFrame) -> None:
        """Write the table for the first time; fails if the folder has files."""
        self._tagged(rows).repartition(RANGE).write.partitionBy(RANGE).parquet(self.path)

    def read(self, ranges: list[int] | None = None) -> DataFrame:
        """All rows, or those of some ranges; the files of other ranges aren't opened."""
        table = self._files()
        if ranges is not None:
            table = table.where(F.col(RANGE).isin(ranges))
        return table.where(LIVE).select(*self.schema.names)

    def _files(self) -> DataFrame:
        stored = StructType([*self.schema.fields, StructField(LIVE, BooleanType()), StructField(RANGE, LongType())])
        return self.spark.read.schema(stored).parquet(self.path)

    def ranges(self, ids: DataFrame, column: str = "id") -> list[int]:
        """The ranges that the ids in ``column`` belong to: at most one number for each range of the table."""
        found = ids.where(F.col(column).isNotNull()).select(self._range(column)).distinct().collect()
        return sorted(r[RANGE] for r in found)

    def replace(self, ranges: list[int], rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of ``ranges``; they may have been made from the table itself.

        The rows are stored elsewhere first. If writing them here breaks off, the same call can be repeated. Raises
        ``ValueError``, and changes nothing, if a row belongs to another range.
        """
        if not ranges:
            return
        staged_at = run_dir(self.spark, "changed-ranges")
        # Only ranges with rows are overwritten, so each that exists gets a marker in case all its rows were deleted.
        markers = self._files().where(F.col(RANGE).isin(ranges)).select(RANGE).distinct().select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields], F.lit(False).alias(LIVE), RANGE)
        self._tagged(rows).unionByName(markers).write.parquet(staged_at)
        staged = self.spark.read.parquet(staged_at)
        if not staged.where(~F.coalesce(F.col(RANGE).isin(ranges), F.lit(False))).isEmpty():
            raise ValueError(f"rows outside the ranges to replace in {self.path}")
        writer = staged.repartition(RANGE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(RANGE).parquet(self.path)

    def _range(self, column: str):
        return F.floor(F.col(column) / self.rows_per_range).cast("long").alias(RANGE)

    def _tagged(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, F.lit(True).alias(LIVE), self._range("id"))
