"""Language identification that weighs a text against what its page and site say."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shopworks.llm.tables import stored

BUCKETS = 1 << 16

#: Neighbouring trigrams aren't independent, so a text's evidence counts as that of so many at most.
TEXT_EVIDENCE = 40

UNKNOWN = "und"


def _trigrams(text: str, step: int = 1 << 20) -> Iterator[np.ndarray]:
    """Hash buckets of all byte trigrams of the text's lower case without digits, in blocks of ``step``."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass").translate(None, b"0123456789"), np.uint8)
    for start in range(0, max(0, len(data) - 2), step):
        x = data[start : start + step + 2].astype(np.uint32)
        mixed = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) & np.uint32(0xFFFFFFFF)
        yield mixed >> np.uint32(16)


@dataclass
class TextModel:
    """Trigram log likelihoods: a row for each hash bucket, a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, text: str | None) -> list[float] | None:
        """The log likelihood of each language, as of ``TEXT_EVIDENCE`` trigrams at most.

        None if every sequence of trigrams is as likely as the text in its best language: then the text has
        no language that the model knows.
        """
        total, n = np.zeros(len(self.languages)), 0
        for grams in _trigrams(text or ""):
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            n += len(grams)
        if not n or total.max() / n <= -np.log(BUCKETS):
            return None
        return (total / n * min(n, TEXT_EVIDENCE)).tolist()


def train_text_model(
    docs: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = 4000, max_languages: int = 256, seed: int = 3,
) -> TextModel:
    """Trigram frequencies of the languages in ``label``, from a random sample of about ``sample_rows`` rows of each.

    The sample bounds the work. A language with fewer rows is used whole, so that the model knows every language
    of the table, whatever the table's size. Only of more than ``max_languages`` labels, as in a column full of
    errors, are the rarest left out, which bounds the model. Rows without text or label are left out too; if no row
    remains, the model knows no language. Each language's number of rows and its counts, which have a fixed size, are
    all that reaches the driver.
    """
    known = docs.where(F.col(label).isNotNull() & (F.length(text) > 0)).select(F.col(label).alias("label"), F.col(text).alias("text"))
    common = known.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_languages)
    shares = {r["label"]: min(1.0, sample_rows / r["count"]) for r in common.collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, words in zip(batch.column("label").to_pylist(), batch.column("text")):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in _trigrams(words.as_py()):
                    own += np.bincount(grams, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array([x.tobytes() for x in counts.values()], pa.binary())], ["label", "counts"])

    if not shares:
        return TextModel([], np.zeros((BUCKETS, 0), np.float32))
    # All tasks draw the sample; only its rows, whose number is bounded, are then counted in a few.
    sample = stored(known.sampleBy("label", shares, seed), "language-sample").coalesce(4)
    totals: dict[str, np.ndarray] = {}
    for lang, counts in sample.mapInArrow(count, "label string, counts binary").toLocalIterator():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, np.int64)
    languages = sorted(totals)
    smooth = np.stack([totals[x] for x in languages], axis=1) + 0.1
    # An unseen trigram counts little less than chance, so that a key or name can't outweigh the words around it.
    weights = np.maximum(np.log(smooth / smooth.sum(axis=0)), -np.log(BUCKETS) - 2)
    return TextModel(languages, weights.astype(np.float32))


def with_scores(records: DataFrame, model: TextModel, text: str = "text") -> DataFrame:
    """Add ``scores``, the text's log likelihood in each language, or null if no language is known."""
    shared = records.sparkSession.sparkContext.broadcast(model)  # a fixed number of bytes for each language
    schema = StructType([*records.schema.fields, StructField("scores", ArrayType(DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(x.as_py()) for x in batch.column(text)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "scores"])

    return records.mapInArrow(run, schema)


def _counts(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """How many rows of each group the text puts into each of ``n`` languages, as the array ``counts``."""
    each = [F.sum(F.when(F.col("guess") == i, F.col("n")).otherwise(0)).cast("double") for i in range(n)]
    return rows.groupBy(*by).agg(F.array(*each).alias("counts"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shrunk(counts: Column, towards: Column, strength: float) -> Column:
    """Shares of ``counts`` after ``strength`` further rows that are spread like ``towards``."""
    return F.zip_with(counts, towards, lambda c, p: (c + p * strength) / (_sum(counts) + strength))


def identify(
    records: DataFrame, model: TextModel, text: str = "text", declared: str = "declared", suffix: str = "suffix", site: str = "site",
    host: str = "host", strength: float = 20.0,
) -> DataFrame:
    """The most probable language of every row, by Bayes' rule over four kinds of evidence.

    These are the text's trigrams, the language that the markup declares, the address suffix, and the host's
    usual languages. How far a declaration or suffix speaks for a language, and what a host usually has, is
    counted over all rows from the languages that the texts alone suggest. A host's shares lean towards its
    site's, and these towards all rows', as if ``strength`` more rows had been seen there.

    Adds ``language`` and its ``confidence``; input columns of these names are replaced. Evidence that is null
    is a value like any other. A text without a known language, also a null or empty one, gets 'und' and null.
    The counts are small tables of one row for each distinct value, and texts are read twice, not stored. A model
    without languages leaves every row 'und'.
    """
    n = len(model.languages)
    names = [declared, suffix, site, host]
    records = records.drop("language", "confidence", "scores")
    if not n:
        return records.withColumns({"language": F.lit(UNKNOWN), "confidence": F.lit(None).cast("double")})
    scored = with_scores(records, model, text)
    guess = F.array_position("scores", F.array_max("scores")) - 1
    seen = stored(scored.where("scores IS NOT NULL").groupBy(*names, guess.alias("guess")).agg(F.count("*").alias("n")), "language-counts")

    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = _counts(seen, [], n).select(_shrunk(F.coalesce("counts", F.array(*[F.lit(0.0)] * n)), even, 1.0).alias("p_all"))
    sites = _counts(seen, [site], n).crossJoin(F.broadcast(overall)).select(  # overall is one row
        F.col(site).alias("of_site"), _shrunk(F.col("counts"), F.col("p_all"), strength).alias("p_site"))
    hosts = _counts(seen, [site, host], n).join(sites, F.col(site).eqNullSafe(F.col("of_site"))).select(
        F.col(site).alias("in_site"), F.col(host).alias("of_host"), _shrunk(F.col("counts"), F.col("p_site"), strength).alias("p_host"))

    totals = _counts(seen, [], n).select(F.col("counts").alias("totals"))

    def likelihood(column: str) -> DataFrame:
        """P(value | language) of the column's values, with one more row of each value."""
        by = _counts(seen, [column], n).crossJoin(F.broadcast(totals))  # totals is one row
        return by.select(F.col(column).alias(f"of_{column}"), F.zip_with("counts", "totals", lambda c, t: (c + 1) / (t + 10)).alias(f"p_{column}"))

    out = scored
    tables = [(stored(hosts, "language-hosts"), {"in_site": site, "of_host": host}), *((stored(likelihood(c), f"language-{c}"), {f"of_{c}": c}) for c in (declared, suffix))]
    for found, keys in tables:
        out = out.join(found, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(c)) for k, c in keys.items()]), "left")
    log = lambda values: F.transform(F.coalesce(values, even), lambda p: F.log(p))
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), [log(F.col(f"p_{c}")) for c in ("host", declared, suffix)], F.col("scores"))
    best = F.array_max("posterior")
    named = F.get(F.array(*[F.lit(x) for x in model.languages]), F.array_position("posterior", best).cast("int") - 1)
    return out.withColumn("posterior", total).select(
        *records.columns, F.coalesce(named, F.lit(UNKNOWN)).alias("language"),
        (1 / _sum(F.transform("posterior", lambda x: F.exp(x - best)))).alias("confidence"),
    )
