"""Which tokens of two vocabularies cover the same bytes of a text, and how often across all texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shopworks.llm.pieces import id_lists, piece_model, slices
from shopworks.llm.tables import stored
from shopworks.llm.tokens import encoder, merge_ranks

#: What ``align`` adds to a document. ``a_sizes`` and ``b_sizes`` are the numbers of tokens in each group.
ALIGNMENT = StructType()
for _name in ("a_ids", "b_ids", "a_sizes", "b_sizes"):
    ALIGNMENT.add(_name, ArrayType(IntegerType()))
ALIGNMENT.add("links", ArrayType(StructType().add("a", "integer").add("b", "integer").add("n", "integer")))

#: What stands in for the ids and sizes in a summary.
SUMMARY = StructType().add("n_a", "long").add("n_b", "long").add("n_groups", "long").add("groups_sha256", "string")


@cache
def token_bytes(tokenizer: str, vocabulary: str) -> tuple[pa.Array, pa.Array]:
    """The bytes of every token of both vocabularies, by id."""
    ranks = merge_ranks(tokenizer)
    first = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        first[i] = token
    return pa.array(first, pa.large_binary()), piece_model(vocabulary, merges=False).spelled


def token_ends(lists: pa.ListArray, surfaces: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Every token's key and id, and the bytes that each document's tokens spell.

    The key holds the token's document and its end in that document: the sum of the token lengths so far, less the
    sum at the document's start. Keys rise from token to token.
    """
    parents, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
    spelled = pc.take(surfaces, ids)
    sums = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(spelled)).to_numpy()]).astype(np.int64)
    bounds = sums[lists.offsets.to_numpy()]
    document = parents.to_numpy().astype(np.int64)
    key = (document << 32) + sums[1:] - bounds[document]
    joined = b"" if spelled.buffers()[2] is None else spelled.buffers()[2].to_pybytes()
    texts = [joined[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    return key, ids.to_numpy(), texts


def sizes_of(places: np.ndarray, documents: np.ndarray, rows: int) -> pa.ListArray:
    """Lists by document of the distances between successive ``places``, the last tokens of groups."""
    ends = np.searchsorted(documents, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.diff(places, prepend=-1).astype(np.int32))


def align_texts(texts: list[str | None], tokenizer: str, vocabulary: str) -> list[pa.Array]:
    """The columns of ``ALIGNMENT`` for a list of texts."""
    encode, first, second = encoder(tokenizer, "<i4"), *token_bytes(tokenizer, vocabulary)
    own = [encode(" " + text) if text else b"" for text in texts]
    theirs = piece_model(vocabulary, merges=False).encode(texts)
    while True:
        a_ids, b_ids = id_lists(own), id_lists(theirs)
        (a_keys, a, a_texts), (b_keys, b, b_texts) = token_ends(a_ids, first), token_ends(b_ids, second)
        whole = [(" " + text).encode() if ids else b"" for text, ids in zip(texts, own)]
        odd = [i for i, spelled in enumerate(whole) if not a_texts[i] == b_texts[i] == spelled]
        if not odd:
            break
        for i in odd:
            own[i] = theirs[i] = b""

    # An end of either side closes one link: the tokens of both sides that hold the byte before it.
    ends = np.sort(np.concatenate([a_keys, b_keys]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    in_a, in_b, document = np.searchsorted(a_keys, ends), np.searchsorted(b_keys, ends), ends >> 32
    shared = (a_keys[in_a] == ends) & (b_keys[in_b] == ends)
    links = pa.table({"document": document, "a": a[in_a], "b": b[in_b]}).group_by(
        ["document", "a", "b"], use_threads=False).aggregate([([], "count_all")]).sort_by("document").combine_chunks()
    bounds = np.searchsorted(links["document"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    counted = pa.StructArray.from_arrays([pc.cast(links[c], pa.int32()).combine_chunks() for c in ("a", "b", "count_all")], ["a", "b", "n"])
    return [
        a_ids, b_ids,
        *(sizes_of(places[shared], document[shared], len(texts)) for places in (in_a, in_b)),
        pa.ListArray.from_arrays(bounds, counted),
    ]


def align(docs: DataFrame, tokenizer: str, vocabulary: str, text: str = "text", digests: bool = False) -> DataFrame:
    """Encode every text with two vocabularies and group the tokens between the byte offsets where both have an end.

    ``tokenizer`` is a ``.tiktoken`` file, ``vocabulary`` a SentencePiece model; workers must be able to read both.
    The text is encoded with the space before it that the second adds itself. Replaces ``text`` by the columns of
    ``ALIGNMENT``; other columns are kept, except those of the same names. ``links`` counts for each pair of ids how
    often two such tokens share bytes in the document. With ``digests``, the columns of ``SUMMARY`` stand in for the ids
    and sizes, which then never leave the task.

    All lists are empty for a null or empty text, and where the tokens of a vocabulary don't spell the text, as with a
    text that holds the mark that the second puts for spaces.
    """
    added = [*SUMMARY.fields, ALIGNMENT["links"]] if digests else ALIGNMENT.fields
    kept = [c for c in docs.columns if c not in {text, *(f.name for f in added)}]
    schema = StructType([*(docs.schema[c] for c in kept), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 1 << 19):
            found = align_texts(batch.column(text).to_pylist(), tokenizer, vocabulary)
            if digests:
                found = [*summaries(*found[:4]), found[4]]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *found], schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def summaries(*lists: pa.ListArray) -> list[pa.Array]:
    """The columns of ``SUMMARY``: counts, and a SHA-256 digest of the groups written as ``1,2|3;4|5,6``.

    That is the ids of both sides, in order. The digest is '' without groups.
    """
    counts = [pc.cast(pc.list_value_length(x), pa.int64()) for x in lists[:3]]
    found = []
    for row in range(len(lists[0])):
        a_ids, b_ids, a_sizes, b_sizes = (x[row].values.to_numpy().astype(np.int64) for x in lists)
        found.append(hashlib.sha256(written(a_ids, b_ids, a_sizes, b_sizes)[:-1]).hexdigest() if len(a_sizes) else "")
    return [*counts, pa.array(found, pa.string())]


def written(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> bytes:
    """All groups in a row, each with a ';' behind it."""
    names = numbers(1 << int(max(a_ids.max(), b_ids.max())).bit_length())
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_marks[a_ends - 1], b_marks[b_ends - 1] = 1, 2
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids * 3 + a_marks
    order[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids * 3 + b_marks
    return pc.take(names, pa.array(order)).buffers()[2].to_pybytes()


@cache
def numbers(limit: int) -> pa.Array:
    """Every number below ``limit`` as text three times, with ',', '|' and ';' behind it."""
    return pa.array([b"%d%c" % (i, mark) for i in range(limit) for mark in b",|;"], pa.large_binary())


def link_counts(aligned: DataFrame, held: int = 1 << 20) -> DataFrame:
    """How often each pair of ids ``a`` and ``b`` is linked in all documents, as ``total``.

    A task adds up its batches until it holds ``held`` pairs; Spark merges these partial counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def counted() -> pa.Table:
            sums = pa.concat_tables(waiting).group_by(["a", "b"], use_threads=False).aggregate([("total", "sum")])
            return sums.select(["a", "b", "total_sum"]).rename_columns(["a", "b", "total"])

        for batch in batches:
            a, b, n = pc.list_flatten(batch.column("links")).flatten()
            waiting.append(pa.table({"a": a, "b": b, "total": pc.cast(n, pa.int64())}))
            rows += len(a)
            if rows > 2 * held:
                waiting = [counted()]
                rows = len(waiting[0])
                if rows > held:
                    yield from waiting[0].to_batches()
                    waiting, rows = [], 0
        if waiting:
            yield from counted().to_batches()

    return aligned.select("links").mapInArrow(run, "a int, b int, total long").groupBy("a", "b").agg(F.sum("total").alias("total"))


def score_links(aligned: DataFrame, frequent: int = 1 << 17) -> DataFrame:
    """Replace each document's ``links`` by what the whole corpus says about them.

    Adds ``n_links``; ``n_best``, the links whose pair is the most frequent one of its ``b`` id, ties included; and
    ``count_sum``, the sum over all links of their pair's count. All are 0 for a document without links.

    Pairs with at least one in ``frequent`` of all links are looked up in a broadcast table, which has at most that
    many rows. The others meet their counts by a shuffle, in which no pair can have a large share.
    """
    rows = stored(aligned.drop("n_links", "n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = stored(link_counts(rows), "link-counts")
    highest = counts.groupBy("b").agg(F.max("total").alias("highest"))
    rated = counts.join(highest, "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    least = (counts.agg(F.sum("total")).first()[0] or 0) / frequent

    links = rows.select("_row", F.inline("links"))
    met = links.join(F.broadcast(rated.where(F.col("total") >= least)), ["a", "b"], "left")
    rest = met.where("total IS NULL").select("_row", "a", "b", "n").join(rated.where(F.col("total") < least), ["a", "b"])
    found = met.where("total IS NOT NULL").select("_row", "n", "total", "best").union(rest.select("_row", "n", "total", "best"))
    sums = found.groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
