"""Sampling documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import stored

#: Words that speak for a topic, as patterns in lower case.
TOPICS: dict[str, str] = {
    "software": r"\b(?:api|code|function|password|software|token|version)\b",
    "legal": r"\b(?:copyright|licen[cs]ed?|rights|terms|warranty)\b",
    "contact": r"@|\b(?:address|call|e-?mail|phone)\b",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic whose pattern ``text`` matches most often, the first of equals; 'general' without a match."""
    lower = F.lower(text)
    hits = F.array(*[F.struct(F.regexp_count(lower, F.lit(p)).alias("n"), F.lit(-i).alias("i"), F.lit(t).alias("topic")) for i, (t, p) in enumerate(topics.items())])
    best = F.array_max(hits)
    return F.when(best["n"] > 0, best["topic"]).otherwise("general")


def tempered(cells: DataFrame, by: str, power: float) -> DataFrame:
    """Target shares of the values of ``by``: their shares of ``tokens`` to the power ``power``, scaled to 1.

    A power below 1 lifts small values and lowers large ones.
    """
    raised = F.pow(F.sum("tokens"), F.lit(power))
    return cells.groupBy(by).agg(raised.alias("w")).select(by, (F.col("w") / F.sum("w").over(Window.partitionBy())).alias("share"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], kept_share: float, rounds: int = 8) -> DataFrame:
    """Iterative proportional fitting of the cells' ``tokens`` to the target shares, as ``weight``.

    ``targets`` has, for each column to balance, a table of its values and their ``share``. Round after
    round and column by column, the weights of each value are scaled to its share of ``kept_share`` of all
    tokens. A weight never exceeds the cell's tokens, since documents aren't repeated; the next round spreads
    what that leaves over the other cells. Values without a target get weight 0; null is a value like others.
    """
    for by, shares in targets.items():
        shares = shares.select(F.col(by).alias("value"), F.col("share").alias(f"share_{by}"))
        cells = cells.join(shares, cells[by].eqNullSafe(shares["value"]), "left").drop("value")
    total = F.sum("tokens").over(Window.partitionBy()) * kept_share
    cells = cells.withColumns({"total": total, "weight": F.col("tokens").cast("double")})
    for _ in range(rounds):
        for by in targets:
            now = F.sum("weight").over(Window.partitionBy(by))
            scaled = F.col("weight") * F.coalesce(F.col(f"share_{by}"), F.lit(0.0)) * F.col("total") / now
            cells = cells.withColumn("weight", F.when(now > 0, scaled).otherwise(0.0))
        cells = cells.withColumn("weight", F.least("weight", "tokens"))
    return cells.drop("total", *(f"share_{by}" for by in targets))


def mix(docs: DataFrame, by: list[str], draw: list[str], power: float = 0.7, kept_share: float = 0.6, seed: int = 7) -> DataFrame:
    """Sample whole rows so that the ``tokens`` of every column in ``by`` near their tempered shares.

    Tokens are summed for each combination of values, the sums are raked to the targets, and a row stays with
    its combination's ``probability``, weight over tokens. Rows are drawn by a hash of the columns ``draw``, so
    the sample doesn't depend on partitions and equal rows stay or go together. A null in ``tokens`` counts as
    0; combinations without tokens have probability 1. Adds ``probability``; an input column of that name is
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("probability")
    cells = stored(docs.groupBy(*by).agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")), "mixing-cells")
    raked = rake(cells, {c: tempered(cells, c, power) for c in by}, kept_share)
    odds = stored(
        raked.select(*[F.col(c).alias(f"of_{c}") for c in by], F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias("probability")),
        "mixing-odds",
    )
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by])
    point = F.pmod(F.xxhash64(F.lit(seed), *draw), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return docs.join(odds, same).where(point < F.col("probability")).select(*docs.columns, "probability")
