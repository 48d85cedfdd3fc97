"""Ranks and ordered lookups that stay distributed when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task. The helpers here
cut each key's rows into ranges of the order column, work out per-range summaries with ordinary
aggregations (map-side combined), and finish with windows over bounded ranges only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.session import shared_dir

# Width of one range of the sequence column; a window never sees more than this many rows of a key.
SEQ_BUCKET = 1 << 16


def bucketed_rank(
    df: DataFrame, keys: Sequence[str], seq: str, out: str = "rank", bucket_size: int = SEQ_BUCKET,
    then: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = 1-based rank of each row within ``keys`` by ``seq`` (then by ``then``).

    Rows are grouped into (key, seq range) cells. The cell sizes are counted with an aggregation, turned
    into running offsets over the (small) table of cells, and added to a row number inside each cell.
    With no ``keys`` the rank is global.
    """
    keys = list(keys)
    cell = F.floor(F.col(seq) / F.lit(bucket_size)).alias("_cell")
    rows = df.withColumn("_cell", cell)
    sizes = rows.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_cell").orderBy(seq, *then)
    return (
        rows.join(offsets, [*keys, "_cell"])
        .withColumn(out, F.col("_offset") + F.row_number().over(within))
        .drop("_cell", "_offset")
    )


def next_marker_seq(
    df: DataFrame, keys: Sequence[str], seq: str, is_marker: Column, out: str, bucket_size: int = SEQ_BUCKET
) -> DataFrame:
    """Add ``out`` = smallest ``seq`` of a marker row at or after each row within ``keys`` (null if none).

    Per (key, seq range) the first marker is found by aggregation; the first marker of any later range
    comes from a window over those small summaries; inside a range a bounded window finishes the job.
    """
    keys = list(keys)
    rows = df.withColumn("_cell", F.floor(F.col(seq) / F.lit(bucket_size))).withColumn(
        "_mark", F.when(is_marker, F.col(seq))
    )
    firsts = rows.groupBy(*keys, "_cell").agg(F.min("_mark").alias("_first"))
    # Read backwards, so that the frame only grows and each range costs one step.
    later = Window.partitionBy(*keys).orderBy(F.desc("_cell")).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(*keys, "_cell", F.min("_first").over(later).alias("_carry"))
    ahead = Window.partitionBy(*keys, "_cell").orderBy(F.desc(seq)).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(carry, [*keys, "_cell"])
        .withColumn(out, F.coalesce(F.min("_mark").over(ahead), F.col("_carry")))
        .drop("_cell", "_mark", "_carry")
    )


def ordered_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``.

    Rows are dealt into as many ordered ranges as the session has shuffle partitions, by a sample of all
    columns in ``order``, so rows that tie in the first can be parted. The dealt rows are checkpointed, as
    another run could cut the ranges elsewhere. Range sizes, one number each, are accumulated and added to a
    row number inside each range.
    """
    shared_dir(df.sparkSession)
    rows = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        rows.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_offset") + F.row_number().over(within))
        .drop("_range", "_offset")
    )


def narrowed(rows: DataFrame, key: Column, descending: bool, start: int, size: int, max_skipped: int, parts: int = 64) -> tuple[DataFrame, int]:
    """The stretch of ``rows``, ordered by ``key`` and then ``id``, that holds the ``size`` places after the first ``start``.

    Also returns how many of its rows are still to be skipped: at most ``max_skipped``, unless more rows than that tie in
    both columns. A sample cuts the order into ``parts`` ranges, whose rows are counted; those without the wanted places
    go, and what remains is cut again. Nothing is sorted or shuffled but the sample, and only the ranges' bounds and
    counts reach the driver. Nulls stand first, or last if ``descending``.
    """
    keyed = [key.alias("key"), F.col("id").alias("then")]
    kinds = [f.dataType for f in rows.select(*keyed).schema.fields]
    order = [F.desc("key") if descending else F.asc("key"), F.asc("then")]

    def reached(bound) -> Column:
        """Whether a row stands at or after ``bound``."""
        value, then = (F.lit(None if x is None else str(x)).cast(kind) for x, kind in zip(bound, kinds))
        later = key < value if descending else key > value
        null_later = (key.isNull() & value.isNotNull()) if descending else (key.isNotNull() & value.isNull())
        tied = key.eqNullSafe(value) & (then.isNull() | F.coalesce(F.col("id") >= then, F.lit(False)))
        return F.coalesce(later, F.lit(False)) | null_later | tied

    total = rows.count() if start > max_skipped else 0
    while start > max_skipped:
        sample = rows.select(*keyed).sample(min(1.0, 20 * parts / max(total, 1)), seed=1).orderBy(*order).collect()
        bounds = sample[:: max(1, len(sample) // parts)]
        passed = sum((reached(b).cast("int") for b in bounds), F.lit(0))
        counts = dict(rows.groupBy(passed.alias("range")).count().collect())
        ahead, first, last, skipped = 0, None, None, 0
        for i in range(len(bounds) + 1):
            ahead += counts.get(i, 0)
            if first is None and ahead > start:
                first, skipped = i, ahead - counts[i]
            if ahead >= start + size:
                last = i
                break
        if first is None:
            return rows.limit(0), 0  # the places lie behind the last row
        held = sum(n for i, n in counts.items() if first <= i <= (len(bounds) if last is None else last))
        if held == total:
            break  # all rows tie
        if first:
            rows = rows.where(reached(bounds[first - 1]))
        if last is not None and last < len(bounds):
            rows = rows.where(~reached(bounds[last]))
        start, total = start - skipped, held
    return rows, start
