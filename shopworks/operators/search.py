"""Search for many terms at once, with an index of the letters that names and descriptions hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters in a gram. Terms without a run of so many letters are looked up by shorter grams.
GRAM = 3


def _grams(text: Column, size: int) -> Column:
    """The different stretches of ``size`` characters in ``text``, found by looking ahead from each character."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)))


def _all_grams(text: Column) -> Column:
    """The grams of every size up to ``GRAM``, and the empty one, which every text holds."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[_grams(text, size) for size in range(1, GRAM + 1)]))


def _needed_grams(term: Column) -> Column:
    """Grams that a text must hold to match ``term``: the longest ones of the runs between its wildcards."""
    runs = F.split(term, "[%_]")

    def of_size(size: int) -> Column:
        return F.array_distinct(F.flatten(F.transform(runs, lambda run: _grams(run, size))))

    found = F.array(F.lit(""))
    for size in range(1, GRAM + 1):
        found = F.when(F.size(of_size(size)) > 0, of_size(size)).otherwise(found)
    return found


def name_terms(products: DataFrame) -> DataFrame:
    """The lower-cased names of all products and the parts of names between spaces, each once, as ``term``."""
    name = F.lower("name")
    terms = products.select(F.explode(F.array_append(F.split(name, " "), name)).alias("term"))
    return terms.where(F.col("term") != "").distinct()


def search_terms(products: DataFrame, terms: DataFrame) -> DataFrame:
    """All matches of every ``term`` of ``terms``, as ``term`` and ``product_id``.

    A product matches as in a search for the term alone: its name or description contains it, case is ignored, and '%'
    and '_' are wildcards. The empty term matches every product; null terms match none, and repeated terms count once.

    A term is looked up by the rarest gram that its matches must hold, so that only products with that gram are compared
    with it. Only ids go through the index; the texts meet their candidates afterwards.
    """
    wanted = terms.select(F.lower("term").alias("term")).where("term IS NOT NULL").distinct()
    texts = products.select(F.col("id").alias("product_id"), F.lower("name").alias("_name"), F.lower("description").alias("_description"))
    needed = wanted.select("term", F.explode(_needed_grams(F.col("term"))).alias("_gram"))
    held = F.array_union(_all_grams(F.coalesce("_name", F.lit(""))), _all_grams(F.coalesce("_description", F.lit(""))))
    index = texts.select("product_id", F.explode(held).alias("_gram")).join(needed.select("_gram").distinct(), "_gram", "left_semi")

    sizes = index.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    rarest = needed.join(sizes, "_gram", "left").groupBy("term").agg(F.min_by("_gram", F.coalesce("_n", F.lit(0))).alias("_gram"))
    candidates = rarest.join(index, "_gram").select("term", "product_id").join(texts, "product_id")

    wild = F.col("term").rlike("[%_]")
    pattern = F.concat(F.lit("%"), F.replace("term", F.lit("\\"), F.lit("\\\\")), F.lit("%"))

    def found(text: str) -> Column:
        return F.coalesce(F.when(wild, F.like(F.col(text), pattern, F.lit("\\"))).otherwise(F.contains(F.col(text), F.col("term"))), F.lit(False))

    return candidates.where(found("_name") | found("_description")).select("term", "product_id")
