"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopworks.llm.tables import stored

BITS = 64
_hash = partial(xxhash.xxh64_intdigest, seed=42)
_space = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, size: int, step: int = 1 << 20) -> Iterator[list[bytes]]:
    """The word shingles of ``text``, in lists made from about ``step`` bytes each."""
    carried: list[bytes] = []
    start = n = 0
    while start < len(text):
        cut = _space.search(text, start + step)
        end = cut.start() if cut else len(text)
        words = carried + text[start:end].split()
        n += len(words) - len(carried)
        found = [b" ".join(x) for x in zip(*(words[i:] for i in range(size)))]
        if found:
            yield found
        carried, start = words[max(0, len(words) - size + 1) :] if size > 1 else [], end
    if 0 < n < size:
        yield [b" ".join(carried)]


def fingerprint(text: str | None, size: int) -> int:
    """The SimHash of a text's ``size``-word shingles; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and repeated shingles count each
    time. A bit is 1 if it is set in more than half of the shingles' XXH64 hashes. A text of fewer words
    has one shingle, all of them.
    """
    ones, n = np.zeros(BITS, np.int64), 0
    for found in _shingles((text or "").encode("utf-8", "surrogatepass").lower(), size):
        hashes = np.fromiter(map(_hash, found), np.uint64, len(found))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(found)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (long, the 64 bits) to every row; an input column of that name is replaced."""
    docs = docs.drop("fingerprint")
    schema = StructType([*docs.schema.fields, StructField("fingerprint", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, schema)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of different values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    A fingerprint is cut into ``max_bits // 2 + 1`` segments. Two fingerprints within the distance then
    agree in one segment up to a single bit. Each fingerprint is stored under its segments and looks up its
    own segments and those with one of their set bits cleared: of two segments one bit apart, exactly one
    has that bit set and so finds the other. Matches are verified on all 64 bits inside the join.
    """
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]

    def segment(i: int) -> Column:
        width = edges[i + 1] - edges[i]
        moved = F.shiftrightunsigned("fingerprint", edges[i])
        return moved if width == BITS else moved.bitwiseAND(F.lit((1 << width) - 1))

    def probes(i: int) -> Column:
        own = segment(i)
        masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (1 << b for b in range(edges[i + 1] - edges[i]))]
        bits = F.filter(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: own.bitwiseAND(m) != 0)
        keys = F.concat(F.array(own), F.transform(bits, lambda m: own.bitwiseXOR(m)))
        return F.transform(keys, lambda k: F.struct(F.lit(i).alias("segment"), k.alias("value")))

    distinct = prints.select("fingerprint").distinct()
    homes = distinct.select(
        F.col("fingerprint").alias("home"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), segment(i).alias("value")) for i in range(segments)])).alias("key"),
    ).select("home", "key.*")
    visits = distinct.select(
        F.col("fingerprint").alias("visitor"), F.explode(F.concat(*[probes(i) for i in range(segments)])).alias("key")
    ).select("visitor", "key.*")
    near = F.bit_count(F.col("home").bitwiseXOR(F.col("visitor"))) <= max_bits
    return (
        visits.join(homes, (visits.segment == homes.segment) & (visits.value == homes.value) & near & (F.col("home") != F.col("visitor")))
        .select(F.least("home", "visitor").alias("a"), F.greatest("home", "visitor").alias("b"))
        .distinct()
    )


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest value that each value of ``pairs`` (``a``, ``b``) reaches, as ``node`` and ``root``.

    Every value takes the smallest root among its neighbours, then the root of that root, until none
    changes. Each round is written to shared storage; only the number of changes reaches the driver.
    """
    links = stored(pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a")), "links")
    roots = stored(links.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("root")), "roots")
    while True:
        known = roots.select(F.col("node").alias("other"), F.col("root").alias("seen"))
        best = links.join(known, "other").groupBy("node").agg(F.min("seen").alias("seen"))
        step = roots.join(best, "node").select("node", "root", F.least("root", "seen").alias("next"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("further"))
        moved = stored(
            step.join(jump, "next").select("node", F.col("root").alias("was"), F.least("next", "further").alias("root")), "roots"
        )
        changed = moved.where("root <> was").limit(1).count()
        roots = moved.drop("was")
        if not changed:
            return roots


def _grouped(classes: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The ``root`` of every class of equal fingerprints, and the smallest ``first`` of each root's classes."""
    roots = connected(close_pairs(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted, rooted.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, max_bits: int, key: str = "doc_id") -> DataFrame:
    """Group the rows whose ``fingerprint`` is linked, directly or through others, within ``max_bits`` bits.

    Equal fingerprints form a class, and links are sought between classes only, so copies aren't paired with
    one another. Adds ``component_id``, the smallest ``key`` of the group, which is null only if all its keys
    are, and ``is_first``, true for exactly one row of each group: one with that key. Input columns of these
    names are replaced. Repeated rows and repeated keys are kept; an empty table gives an empty result. All
    columns of ``docs`` are stored and shuffled, so it had best hold no texts.
    """
    columns = [c for c in docs.columns if c not in ("component_id", "is_first")]
    rows = docs.select("fingerprint", F.col(key).alias("key"), F.struct(*columns).alias("kept"), F.monotonically_increasing_id().alias("row"))
    rows = stored(rows, "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row"))
    rooted, groups = _grouped(stored(rows.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-classes"), max_bits)
    named = rooted.select("fingerprint", "root").join(groups, "root").drop("root")
    return rows.join(named, "fingerprint").select(
        "kept.*", F.col("first.key").alias("component_id"), (F.col("row") == F.col("first.row")).alias("is_first")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest ``key``, a null key only if no other is there.

    Groups are those of ``near_duplicates``; texts without words form one group. They are found from fingerprints
    and row hashes alone, and each text is shuffled once, to meet the list of rows that stay. Rows with equal key
    and text count as one row, and merge before the shuffle. Columns stay as they are, whatever their names.
    """
    # Two hashes of 64 bits name a row, since one would repeat in billions of rows.
    names = [F.xxhash64(key, text), F.xxhash64(F.lit(1), text, key)]
    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.array(*names).alias("row"))
    prints = fingerprints(slim, shingle_words).drop("text")
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row"))
    _, groups = _grouped(stored(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-classes"), max_bits)
    stay = groups.select(F.col("first.row")[0].alias("a"), F.col("first.row")[1].alias("b"))
    rows = docs.select(F.struct("*").alias("kept"), names[0].alias("a"), names[1].alias("b")).dropDuplicates(["a", "b"])
    return rows.join(stay, ["a", "b"], "left_semi").select("kept.*")
