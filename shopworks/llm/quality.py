"""Quality rules whose outcomes are stored once and judged by versioned policies."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_exclamations")

SPACE = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))

#: Each rule's condition for failing, in the order of its bit; new rules go to the end. Shares are of words.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "3 * n_dup_lines > n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
    "many_exclamations": "5 * n_exclamations > n_words",
}

#: The rules that each version of the filter applies.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "odd_word_length", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a run of ``size`` words that occurs more than once in the list."""
    if len(words) <= size:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs = ids
    for i in range(1, size):
        _, runs = np.unique(runs[: len(ids) - i] * len(number) + ids[i:], return_inverse=True)
    repeated = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i : len(repeated) + i] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; words are split at ASCII white space, null has none."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    kept = lambda drop: len(data.translate(None, drop))
    return (
        len(words), kept(SPACE) - (len(data) - len(text)), len(data) - kept(b"#*$%&|<>"), len(lines) - len(set(lines)),
        repeated_words(words), len(data) - kept(LETTERS), len(data) - kept(CAPITALS), data.count(b"!"),
    )


def ledger(docs: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Evaluate every rule once: the rows with their ``MEASURES`` and ``failed`` (long), in place of ``text``.

    Bit ``i`` of ``failed`` is set if rule ``i`` fails. Input columns named like these are replaced. A null or
    empty text measures 0 throughout. Rows are judged on their own, so repeated rows get equal results.
    """
    kept = [f for f in docs.schema.fields if f.name != text and f.name not in (*MEASURES, "failed")]
    schema = StructType([*kept, *(StructField(m, LongType()) for m in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(x.as_py()) for x in batch.column(text)]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *columns], schema.names)

    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules.values())]
    return docs.select(*[f.name for f in kept], text).mapInArrow(run, schema).withColumn("failed", sum(bits, F.lit(0)).cast("long"))


def mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that ``policy`` names."""
    return sum(1 << i for i, name in enumerate(rules) if name in set(policy))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablation(entries: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each rule of ``policy``: ``rejected`` rows that fail it, and ``only`` those that fail no other.

    The ledger is summed by its bits first, so nothing is measured again and a row counts once. ``only`` is
    what the policy would keep in addition without the rule.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy, rules)))
    patterns = entries.groupBy(bits.alias("bits")).count()
    named = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, n in enumerate(rules) if n in set(policy)])
    return (
        patterns.select("bits", "count", F.explode(named).alias("r")).groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only"),
        )
    )
