"""Groups of words that differ in one letter, found with an index of grams of variable length."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopworks.llm.pieces import slices
from shopworks.llm.tables import stored

LETTERS = "A-Za-zÀ-ÿ"
END = "\0"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS, shortest: int = 7, held: int = 1 << 19) -> DataFrame:
    """How often each word of at least ``shortest`` letters stands in all texts, as ``word`` and ``n``.

    A word is the longest possible run of ``letters``; A to Z count as small letters. Null texts have no words. A task
    adds up its texts until it holds ``held`` different words; Spark merges these partial counts.
    """
    runs = re.compile(f"[{letters}]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, text):
            for x in batch.column(text):
                if found := x.as_py():
                    seen.update(runs.findall(found.encode().lower().decode()))
            if len(seen) > held:
                yield counted()
                seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_lengths(shortest: int) -> Iterator[int]:
    """The lengths that grams may have: a few letters more at a time, so that long words need few steps."""
    while True:
        yield shortest
        shortest += max(1, shortest // 4)


class Rings:
    """Words closed to rings by an end mark, with 64-bit keys for every stretch of a ring.

    ``word`` and ``place`` name the word and the letter at which each of the rings' grams starts.
    """

    def __init__(self, words: list[str]):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.word)) - self.firsts[self.word]
        # Each ring is laid out twice, so that stretches across its end are contiguous.
        self.start = 2 * self.firsts[self.word] + self.place
        codes = np.frombuffer("".join([(w + END) * 2 for w in words]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        codes = (codes + np.uint64(1)) * BASE
        codes ^= codes >> np.uint64(29)
        powers = np.cumprod(np.full(len(codes), BASE))
        self.back = np.cumprod(np.full(len(codes), INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])

    def keys(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """A key for the stretch of each ``size`` from each ``start``; equal stretches have equal keys."""
        key = (self.sums[start + size] - self.sums[start]) * self.back[start]
        return mixed(key, size)

    def keys_without(self, word: int) -> np.ndarray:
        """Keys of the word itself and of the word without each of its letters."""
        first, size = 2 * self.firsts[word], self.sizes[word] - 1
        left_out = np.arange(first, first + size)
        end, start = self.sums[[first + size]], self.sums[[first]]
        parts = (self.sums[left_out] - start) + (end - self.sums[left_out + 1]) * INVERSE
        return mixed(np.append(parts, end - start) * self.back[first], np.append(np.full(size, -size), -size - 1))


def mixed(key: np.ndarray, salt: np.ndarray) -> np.ndarray:
    key = (key ^ (key >> np.uint64(31))) * BASE + salt.astype(np.uint64)
    return ((key ^ (key >> np.uint64(29))) * BASE).view(np.int64)


def holds(dictionary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in the sorted ``dictionary``."""
    at = np.searchsorted(dictionary, keys)
    return dictionary[np.minimum(at, len(dictionary) - 1)] == keys if len(dictionary) else np.zeros(len(keys), bool)


def decompose(rings: Rings, dictionary: np.ndarray, shortest: int, below: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram at each place of the rings: the shortest stretch that isn't in the dictionary of frequent ones.

    Returns the keys and sizes of the grams, and the indices of those that aren't settled by the lengths under
    ``below``. A gram is at most the whole ring.
    """
    limit = rings.sizes[rings.word]
    keys, sizes = np.zeros(len(limit), np.int64), np.zeros(len(limit), np.int64)
    left = np.arange(len(limit))
    for length in gram_lengths(shortest):
        if not len(left) or below and length >= below:
            return keys, sizes, left
        sizes[left] = np.minimum(length, limit[left])
        keys[left] = rings.keys(rings.start[left], sizes[left])
        left = left[holds(dictionary, keys[left]) & (sizes[left] < limit[left])]


def gram_dictionary(words: DataFrame, shortest: int, frequent: int, most: int) -> np.ndarray:
    """The sorted keys of all grams that more than ``frequent`` words hold.

    Longer grams are counted only where the next shorter one is frequent. The dictionary is given to every task, so it
    takes ``most`` keys at most (8 bytes each), the most frequent of a length first. Where it is full, grams stay
    shorter and their lists longer, but nothing is lost.
    """
    dictionary = np.zeros(0, np.int64)
    for length in gram_lengths(shortest):
        known = words.sparkSession.sparkContext.broadcast(dictionary)

        def run(batches: Iterator[pa.RecordBatch], known=known, length=length) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rings = Rings(batch.column("word").to_pylist())
                left = decompose(rings, known.value, shortest, length)[2]
                left = left[rings.sizes[rings.word[left]] > length]
                grams = pa.table({"key": rings.keys(rings.start[left], np.full(len(left), length)), "word": rings.word[left]})
                once = grams.group_by(["key", "word"], use_threads=False).aggregate([])
                counts = once.group_by("key", use_threads=False).aggregate([([], "count_all")])
                yield from counts.rename_columns(["key", "n"]).combine_chunks().to_batches()

        counts = words.select("word").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        found = counts.where(F.col("n") > frequent).orderBy(F.desc("n"), "key").limit(most - len(dictionary)).select("key").toArrow()
        if not len(found):
            return dictionary
        dictionary = np.sort(np.concatenate([dictionary, found["key"].to_numpy()]))


def listed_grams(words: DataFrame, dictionary: np.ndarray, shortest: int) -> DataFrame:
    """The grams under which each word is listed, as ``key`` and ``place`` beside the columns of ``words``.

    Changing a letter, or putting one in or taking one out, changes only grams that reach over that place, and leaves
    the others at most one place further on. No place lies in more grams than the word's bound. Two such words
    therefore share one of their ``bound + 1`` grams of the lowest keys, and the others needn't be listed.

    That fails where all of a word's grams reach over one place, since too many words share most of its letters. Such
    words are listed under all their grams, and under themselves with each letter left out, which any two of them share.
    """
    known = words.sparkSession.sparkContext.broadcast(dictionary)
    schema = StructType([*words.schema.fields]).add("key", "long").add("place", "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = Rings(batch.column("word").to_pylist())
            if not len(rings.word):
                continue
            keys, sizes, _ = decompose(rings, known.value, shortest)
            steps = np.zeros(2 * len(keys) + 1, np.int64)
            steps[rings.start] = 1
            steps -= np.bincount(rings.start + sizes, minlength=len(steps))
            covered = np.cumsum(steps)
            bound = np.maximum.reduceat(covered[rings.start] + covered[rings.start + rings.sizes[rings.word]], rings.firsts)

            order = np.lexsort((keys, rings.word))
            last = keys[order[rings.firsts + np.minimum(bound, rings.sizes - 1)]]
            listed = np.flatnonzero(keys <= last[rings.word])
            rows, found, places = rings.word[listed], keys[listed], rings.place[listed]
            for word in np.flatnonzero(bound >= rings.sizes):
                more = rings.keys_without(word)
                rows, found = np.append(rows, np.full(len(more), word)), np.append(found, more)
                places = np.append(places, np.zeros(len(more), np.int64))
            columns = [c.take(pa.array(rows)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found), pa.array(places.astype(np.int32))], schema.names)

    return words.mapInArrow(run, schema)


def near_words(words: DataFrame, shortest: int = 4, frequent: int = 32, most: int = 1 << 24) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``words`` that differ by one letter put in, left out or changed, with ``n_a`` and ``n_b``.

    ``words`` has a row for each ``word``, with its count ``n``. A list of the index holds at most ``frequent`` words
    unless the dictionary is full (see ``gram_dictionary``), and candidates are compared inside the join.
    """
    grams = listed_grams(words.select("word", "n"), gram_dictionary(words, shortest, frequent, most), shortest)
    a = grams.select("key", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    b = grams.select("key", F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    near = (F.col("a") < F.col("b")) & (F.abs(F.col("place_a") - F.col("place_b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, (a.key == b.key) & near).select("a", "b", "n_a", "n_b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each ``word`` arrives by following ``form`` from word to word, as ``root``. Forms mustn't run in circles.

    Every round doubles the steps that are followed.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not step.where("moved").limit(1).count():
            return step.drop("moved")
        reached = step.drop("moved")


def group_variants(words: DataFrame, ratio: int = 10, **index: int) -> DataFrame:
    """Name for every word the frequent word that it is probably a misspelling of.

    ``words`` has a row for each ``word`` and its count ``n``. Adds ``n_near``, the number of words one letter away;
    ``form`` and ``form_n``, the most frequent of these and its count, if that is at least ``ratio`` times the word's own
    (of equal counts, the first in the order of code points); and ``root``, the last word that forms lead to, or the word
    itself. Words of few letters have many neighbours by chance, so leave them out. Null words and words with a NUL
    character have no near words. An empty table gives an empty result. ``index`` is passed on to ``near_words``.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_words(words.where(~F.contains("word", F.lit(END))), **index)
    sides = F.stack(F.lit(2), "a", "b", -F.col("n_b"), "b", "a", -F.col("n_a")).alias("word", "near", "rank")
    best = pairs.select(sides).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct("rank", "near")).alias("first"))
    best = best.select("word", "n_near", (-F.col("first.rank")).alias("form_n"), F.col("first.near").alias("form"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n")), "word-forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
