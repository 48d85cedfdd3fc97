"""Join helpers: broadcast only sides whose planned size is known to be small."""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopworks.session import shared_dir

# Largest estimated size, in bytes, of a side that is hinted for broadcast.
BROADCAST_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan (file sizes scaled by the projection)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast when the estimated size is below ``limit``; otherwise leave the choice to Spark
    (sort-merge join, re-planned at run time by adaptive execution)."""
    try:
        size = estimated_bytes(df)
    except PySparkAttributeError:  # a Spark Connect session tells no size
        return df
    return F.broadcast(df) if size <= limit else df


# Most rows of a side that is broadcast after its rows were counted; each holds a few short values.
BROADCAST_ROWS = 1_000_000


def counted_side(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them; they are hinted for broadcast if there are at most ``BROADCAST_ROWS``."""
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()
    n = rows.count()
    return (F.broadcast(rows) if n <= BROADCAST_ROWS else rows), n
