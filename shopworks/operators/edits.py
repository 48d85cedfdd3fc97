"""Inserts, edits and deletions of catalog and address rows.

A table of edits has ``seq`` (the order of arrival), ``action`` (``insert``, ``update`` or ``delete``), ``id`` (the row
meant, null for inserts) and the new values. Edits of unknown rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopworks.functions.checks import error_map
from shopworks.functions.dates import ts_literal
from shopworks.functions.text import is_empty
from shopworks.operators.changes import ChangeResult
from shopworks.operators.checkout import max_id
from shopworks.operators.quality import category_errors, product_edit_errors
from shopworks.operators.sequence import bucketed_rank

ADDRESS_COLUMNS = ["first_name", "last_name", "email", "address", "city", "state", "zip_code"]
PRODUCT_COLUMNS = ["name", "price", "discount_price", "stock", "gender"]
FAQ_MESSAGE = "Question and answer are required"


def apply_edits(table: DataFrame, edits: DataFrame, fields: list[str], inserted: dict[str, Column] | None = None,
                updated: dict[str, Column] | None = None) -> DataFrame:
    """``table`` after all ``edits``: a deleted row is gone, another one takes the ``fields`` of its last update.

    Inserted rows get the ids after the highest stored one, in ``seq`` order. ``inserted`` and ``updated`` give columns
    that new and updated rows set by themselves, such as times.
    """
    is_update = F.col("action") == "update"
    latest = edits.where(F.col("action").isin("update", "delete")).groupBy("id").agg(
        F.bool_or(F.col("action") == "delete").alias("_gone"),
        F.max_by(F.when(is_update, F.struct(*fields)), F.when(is_update, F.col("seq"))).alias("_new"),
    )
    kept = table.join(latest, "id", "left").where(~F.coalesce("_gone", F.lit(False)))
    values = {c: F.col("_new")[c] for c in fields} | (updated or {})
    kept = kept.select(*[
        F.when(F.col("_new").isNotNull(), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in table.columns
    ])
    ranked = bucketed_rank(edits.where(F.col("action") == "insert"), [], "seq", out="_rank")
    new = ranked.withColumns({"id": F.lit(max_id(table)) + F.col("_rank")} | (inserted or {}))
    return kept.unionByName(new.select(*table.columns))


def edit_faqs(product_faqs: DataFrame, edits: DataFrame, as_of="2025-07-01 00:00:00") -> ChangeResult:
    """Apply edits of questions and answers; new values that lack either are rejected."""
    lacking = (F.col("action") != "delete") & (is_empty(F.col("question")) | is_empty(F.col("answer")))
    table = apply_edits(product_faqs, edits.where(~lacking), ["question", "answer"], {"created_at": ts_literal(as_of)})
    rejected = edits.where(lacking).withColumn("message", F.lit(FAQ_MESSAGE))
    return ChangeResult(table, {"product_faqs": table}, rejected)


def edit_addresses(addresses: DataFrame, edits: DataFrame, as_of="2025-07-01 00:00:00") -> ChangeResult:
    """Apply edits of saved addresses; values are taken as they are."""
    now = ts_literal(as_of)
    table = apply_edits(addresses, edits, ADDRESS_COLUMNS, {"created_at": now, "updated_at": now}, {"updated_at": now})
    return ChangeResult(table, {"addresses": table})


def edit_categories(categories: DataFrame, products: DataFrame, edits: DataFrame) -> ChangeResult:
    """Apply edits of categories that pass the create rules; products of deleted categories have none afterwards."""
    checked = edits.withColumn("errors", F.when(F.col("action") == "delete", error_map([])).otherwise(category_errors()))
    passed = checked.where(F.size("errors") == 0)
    table = apply_edits(categories, passed, ["name", "description", "image_url"])
    gone = passed.where(F.col("action") == "delete").select("id").join(categories, "id", "left_semi").distinct()
    gone = gone.select(F.col("id").alias("category_id"), F.lit(True).alias("_gone"))
    moved = products.join(gone, "category_id", "left").withColumn(
        "category_id", F.when(F.col("_gone").isNull(), F.col("category_id"))
    ).select(*products.columns)
    sizes = moved.groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("products"))
    output = table.join(sizes, "id", "left").select(
        "id", "name", "description", "image_url", F.coalesce("products", F.lit(0)).cast("bigint").alias("products")
    )
    return ChangeResult(output, {"categories": table, "products": moved}, checked.where(F.size("errors") > 0))


def edit_products(products: DataFrame, edits: DataFrame) -> ChangeResult:
    """Overwrite the supplied fields of products (``seq``, ``id`` and the fields; null or empty: not supplied).

    An edit with a failing field changes nothing. Of several edits, each field takes the last value from a passing one,
    and ``errors`` are those of the last edit.
    """
    checked = edits.withColumn("errors", product_edit_errors())
    passes = F.size("errors") == 0
    latest = [F.max_by("errors", "seq").alias("errors")]
    for c in PRODUCT_COLUMNS:
        supplied = passes & (~is_empty(F.col(c)) if c in ("name", "gender") else F.col(c).isNotNull())
        latest.append(F.max_by(F.when(supplied, F.col(c)), F.when(supplied, F.col("seq"))).alias(f"_new_{c}"))
    joined = products.join(checked.groupBy("id").agg(*latest), "id", "left").withColumns(
        {c: F.coalesce(f"_new_{c}", c) for c in PRODUCT_COLUMNS}
    )
    output = joined.select("id", F.coalesce("errors", error_map([])).alias("errors"), *PRODUCT_COLUMNS)
    return ChangeResult(output, {"products": joined.select(*products.columns)}, checked.where(~passes))
