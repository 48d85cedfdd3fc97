"""Sorting the store's rows into those that its database constraints allow and those to set aside."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopworks.functions.joins import counted_side
from shopworks.operators.quality import FOREIGN_KEYS, UNIQUE, row_rules

# Tables in the order in which they can be judged: each refers to tables of earlier steps only.
STEPS = (
    ("accounts", "categories", "coupons"),
    ("profiles", "addresses", "products", "shop_orders"),
    ("product_images", "product_faqs", "order_lines", "reviews"),
)
OUTCOMES = ("kept", "invalid", "duplicate", "orphaned")


def _with_copies(rows: DataFrame) -> DataFrame:
    """Flag all but one of the rows that share an id as ``_copy``."""
    repeated, n = counted_side(rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND id IS NOT NULL").select("id"))
    if not n:
        return rows.withColumn("_copy", F.lit(False))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.to_json(F.struct(*rows.columns))))
    shared = rows.join(repeated, "id", "left_semi").withColumn("_copy", place > 1)
    single = rows.join(repeated, "id", "left_anti").withColumn("_copy", F.lit(False))
    return single.unionByName(shared)


def judge_rows(name: str, rows: DataFrame, missing: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """The rows of the table ``name`` with their ``outcome``; the first that holds counts.

    ``invalid`` rows break a rule by themselves. A ``duplicate`` shares a value that must be unique with a row of a lower
    id, or its id with another row; of rows that share an id, one stays. An ``orphaned`` row refers to an id in
    ``missing``. Products only lose such a category, which ``uncategorised`` tells. Only repeated values and missing
    ids are joined to the table.
    """
    judged, duplicate, orphaned, lost = _with_copies(rows), F.col("_copy"), F.lit(False), F.lit(False)
    for i, (column, fold) in enumerate(UNIQUE.get(name, [])):
        value = F.lower(column) if fold else F.col(column)
        first = rows.where(value.isNotNull()).groupBy(value.alias(f"_value{i}")).agg(F.min("id").alias(f"_first{i}"), F.count(F.lit(1)).alias("n"))
        first, n = counted_side(first.where("n > 1").drop("n"))
        if n:
            judged = judged.join(first, value == F.col(f"_value{i}"), "left")
            duplicate = duplicate | F.coalesce(F.col("id") > F.col(f"_first{i}"), F.lit(False))
    for column in FOREIGN_KEYS.get(name, {}):
        if (name, column) in missing:
            ids = missing[name, column].select(F.col("id").alias(f"_no_{column}"))
            judged = judged.join(ids, F.col(column) == F.col(f"_no_{column}"), "left")
            if column == "category_id":
                lost = F.col(f"_no_{column}").isNotNull()
            else:
                orphaned = orphaned | F.col(f"_no_{column}").isNotNull()
    outcome = (
        F.when(reduce(or_, row_rules(name).values()), "invalid").when(duplicate, "duplicate").when(orphaned, "orphaned").otherwise("kept")
    )
    judged = judged.withColumns({"outcome": outcome, "uncategorised": lost & (outcome == "kept")})
    columns = [F.when(~F.col("uncategorised"), F.col(c)).alias(c) if c == "category_id" else F.col(c) for c in rows.columns]
    return judged.select(*columns, "outcome", "uncategorised")


def outcome_counts(name: str, judged: DataFrame) -> DataFrame:
    """One row: the numbers of rows of the table ``name`` by outcome."""
    return judged.agg(
        F.count(F.lit(1)).alias("rows_read"), *[F.count_if(F.col("outcome") == x).alias(x) for x in OUTCOMES],
        F.count_if("uncategorised").alias("uncategorised"),
    ).select(F.lit(name).alias("table_name"), "*")
