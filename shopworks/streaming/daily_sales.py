"""Daily order counts and revenue, kept current while orders arrive as a stream.

Orders are grouped into one-day event-time windows behind a watermark of ``lateness``; in update mode
each micro-batch emits the days it changed, and the latest emission per day is the current total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.functions.pricing import money_sum
from shopworks.sources.schemas import SCHEMAS, WIDE_MONEY
from shopworks.streaming.common import current_rows, file_stream, run_available

DAY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("total_revenue", WIDE_MONEY),
])


def daily_stream(orders: DataFrame, lateness_days: int = 365) -> DataFrame:
    # The watermark needs a session-zone timestamp; sessions run in UTC, so wall-clock values are kept.
    ts = orders.withColumn("_ts", F.col("created_at").cast("timestamp"))
    windowed = ts.withWatermark("_ts", f"{lateness_days} days").groupBy(F.window("_ts", "1 day")).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum(F.col("total_amount")).alias("total_revenue")
    )
    return windowed.select(F.to_date(F.col("window.start")).alias("date"), "order_count", "total_revenue")


def latest_days(rows: DataFrame) -> DataFrame:
    """The last emission of every day."""
    latest = rows.withColumn("_b", F.max("batch").over(Window.partitionBy("date")))
    return latest.where(F.col("batch") == F.col("_b"))


def run_daily_sales(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                    lateness_days: int = 365, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, SCHEMAS["shop_orders"], file_glob, max_files_per_trigger)
    run_available(daily_stream(stream, lateness_days), output_dir, checkpoint_dir)
    return current_rows(spark, output_dir, DAY, latest_days)
