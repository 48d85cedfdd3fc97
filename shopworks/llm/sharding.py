"""Contiguous shards of near equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import stored


def byte_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Cut ``rows``, in the order of the columns ``order``, into ``shards`` runs of near equal total ``size``.

    Rows are dealt into ordered ranges and written once. The totals of the ranges (one row for each
    partition) give every range the bytes before it; a running sum inside each range completes the global
    prefix sum. A row belongs to the shard in whose share of the total its first byte falls, so no shard
    differs from an equal share by more than one row's size.

    Adds ``size`` (long), ``shard`` (int, from 0), ``slot`` (long, gapless from 0 in each shard) and
    ``first_byte`` (long, the bytes before the row); input columns of these names are replaced. A null size
    counts as 0. Rows that are equal in ``order``, null or not, follow one another and may be split between
    shards. With fewer rows than shards, some shards stay empty; an empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in ("size", "shard", "slot", "first_byte")]
    sized = rows.select(
        F.struct(*kept).alias("row"), F.struct(*order).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranges = sized.repartitionByRange("key", "tie").withColumn("part", F.spark_partition_id())
    ranges = stored(ranges, "byte-shards")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("key", "tie")
    up_to = inside.rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("first_byte") / F.greatest(F.col("all_bytes"), F.lit(1)) * shards
    placed = (
        ranges.withColumns({"bytes": F.sum("size").over(up_to), "n": F.row_number().over(inside)})
        .join(F.broadcast(totals), "part")  # one row for each partition of the table
        .withColumn("first_byte", F.col("bytes_before") + F.col("bytes") - F.col("size"))
        .withColumn("shard", F.least(F.floor(share), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("n") - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # at most one row for each shard
        "row.*", "size", "shard", (F.col("place") - F.col("start")).alias("slot"), "first_byte"
    )
