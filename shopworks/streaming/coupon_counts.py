"""Per-coupon use counts, kept current while coupon requests arrive on the cart request stream.

Requests are matched to coupons by a stream-static join on the lower-cased code, which also drops expired ones. The
state is one bitmap for each coupon and range of seqs, with a bit for every request seen. A request that is delivered
again, or whose file arrives late, so sets the same bit as it would have in order, and a popular code keeps many tasks
busy. A usage limit only caps the number of requests, since the first ones win, so it is applied to the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopworks.sources.schemas import SCHEMAS
from shopworks.streaming.common import current_rows, file_stream, run_available

COUNT = T.StructType([
    T.StructField("coupon_id", T.LongType()),
    T.StructField("part", T.LongType()),
    T.StructField("requests", T.LongType()),
])


def coupon_stream(requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """How many different timely requests each coupon has had so far in each range of seqs."""
    book = coupons.select(F.col("id").alias("coupon_id"), F.lower("code").alias("_code"), "expires_at")
    asked = requests.where((F.col("op") == "coupon") & F.col("code").isNotNull() & (F.col("code") != ""))
    timely = F.col("expires_at").isNull() | (F.col("expires_at") > F.col("ts"))
    matched = asked.join(book, F.lower(F.col("code")) == F.col("_code")).where(timely)
    seen = matched.groupBy("coupon_id", F.bitmap_bucket_number("seq").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("seen"))
    return seen.select("coupon_id", "part", F.bitmap_count("seen").alias("requests"))


def latest_counts(counts: DataFrame) -> DataFrame:
    """The last count of every range; counts never fall."""
    return counts.groupBy("coupon_id", "part").agg(F.max("requests").alias("requests"))


def coupon_totals(counts: DataFrame, coupons: DataFrame) -> DataFrame:
    """Accepted requests per coupon: all timely ones, up to the uses that were left."""
    asked = counts.groupBy("coupon_id").agg(F.sum("requests").alias("requests"))
    # A limit without a use count leaves nothing to use.
    left = F.greatest(F.coalesce(F.col("usage_limit") - F.col("times_used"), F.lit(0)), F.lit(0))
    count = F.coalesce("requests", F.lit(0))
    accepted = F.when(F.col("usage_limit").isNull(), count).otherwise(F.least(count, left)).cast("bigint")
    found = coupons.withColumnRenamed("id", "coupon_id").join(asked, "coupon_id", "left").withColumn("accepted", accepted)
    return found.select("coupon_id", "code", "accepted", (F.col("times_used") + F.col("accepted")).cast("int").alias("times_used"))


def run_coupon_counts(spark: SparkSession, source_dir: str, coupons: DataFrame, output_dir: str,
                      checkpoint_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = file_stream(spark, source_dir, SCHEMAS["cart_log"], file_glob, max_files_per_trigger)
    run_available(coupon_stream(stream, coupons), output_dir, checkpoint_dir)
    return coupon_totals(current_rows(spark, output_dir, COUNT, latest_counts), coupons)
