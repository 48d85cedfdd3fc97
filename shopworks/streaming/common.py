"""Shared pieces of the streaming jobs: file-stream sources, an idempotent per-batch sink and its current view."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Input of one micro-batch, unless a number of files is given. A file is never cut.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source_dir`` with a declared schema; new files are new input.

    ``file_glob`` picks what is read there: single files, or tables that are folders of files.
    A backlog is read in micro-batches of bounded size, until nothing is left.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        # In braces a plain name is a pattern too. Otherwise Spark takes the path for the root of a partitioned table, which a file can't be.
        source_dir = f"{source_dir.rstrip('/')}/{{{file_glob}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(source_dir)


def batch_sink(output_dir: str):
    """foreachBatch writer: each micro-batch goes to its own ``batch=<id>/full=0`` folder, overwritten if the
    batch is replayed after a failure, so a restart never duplicates output."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}/full=0")

    return write


def run_available(stream: DataFrame, output_dir: str, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_sink(output_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_rows(spark: SparkSession, output_dir: str, schema: T.StructType, latest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What holds after all micro-batches: ``latest`` of their rows, which also have their ``batch`` number.

    The result is written beside the last batch, as ``full=1``. Later calls start from it and read only the
    batches that came since, so their work doesn't grow with the age of the stream.
    """
    parts = [T.StructField("batch", T.LongType()), T.StructField("full", T.IntegerType())]
    emitted = spark.read.schema(T.StructType(schema.fields + parts)).parquet(output_dir)
    newest = {r.full: r.batch for r in emitted.groupBy("full").agg(F.max("batch").alias("batch")).collect()}
    base, last = newest.get(1, -1), newest.get(0, -1)
    if last > base:
        full, batch = F.col("full"), F.col("batch")
        since = emitted.where(((full == 1) & (batch == base)) | ((full == 0) & (batch > base)))
        latest(since).select(schema.names).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={last}/full=1")
    elif base < 0:
        return emitted.select(schema.names)
    return spark.read.schema(schema).parquet(f"{output_dir.rstrip('/')}/batch={max(last, base)}/full=1")
