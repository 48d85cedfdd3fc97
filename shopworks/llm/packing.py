"""Packing tokenised documents into sequences of fixed length by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shopworks.llm.tokens import encoder


def near_equal(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the indices of ``sizes`` into ``windows`` lists of near equal sums (Karmarkar and Karp).

    Each size starts as a partition of its own: itself and empty windows. The two partitions with the
    largest imbalance are merged, the fullest windows of one with the emptiest of the other, until one is left.
    """
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, i, loads, [[i]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, loads, members = heapq.heappop(heap)
        _, _, others, theirs = heap[0]
        loads = loads + others[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order]
        members = [members[j] + theirs[windows - 1 - j] for j in order.tolist()]
        heapq.heapreplace(heap, (int(loads[-1] - loads[0]), i, loads - loads[-1], members))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Near equal windows of at most ``capacity``, as few as differencing manages; no size may exceed it."""
    count = -(-sum(sizes) // capacity)
    while True:
        found = near_equal(sizes, count)
        if all(sum(sizes[i] for i in w) <= capacity for w in found):
            return found
        count += 1


def pack(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text",
    block: int = 64,
) -> DataFrame:
    """Pack every row's token ids, each followed by ``end_id``, into sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a vocabulary file that all workers can read (see ``tokens.encoder``). Strings of special
    tokens in a text get the ids of these tokens.

    A document's ids are first cut into full sequences. What remains is kept whole and collected until it
    would fill ``block`` sequences; that block is dealt into windows of near equal length. A task holds one
    block at a time, and no rows move between tasks.

    Returns one row for each piece: ``key``, ``start`` (the document's ids before it), ``length``, ``ids``
    (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the
    sequence). A null or empty text has the end id alone. Repeated rows are packed each time; an empty table
    gives an empty result.
    """
    schema = StructType([
        StructField(key, docs.schema[key].dataType), StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, special=True)
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        total = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_id, waiting, total
            rows = []
            for members in windows([len(x[2]) // 4 for x in waiting], capacity):
                offset = 0
                for doc, start, ids, n in (waiting[i] for i in members):
                    rows.append((doc, start, len(ids) // 4, ids, n, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            waiting, total = [], 0
            return batch_of(rows)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

        for batch in batches:
            types = [batch.schema.field(key).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for doc, words in zip(batch.column(key), batch.column(text)):
                doc, ids = doc.as_py(), encode(words.as_py() or "") + end
                n = len(ids) // 4
                full = n // capacity
                if full:
                    yield batch_of([
                        (doc, i * capacity, capacity, ids[4 * i * capacity : 4 * (i + 1) * capacity], n, next_id + i, 0) for i in range(full)
                    ])
                    next_id += full
                if n > full * capacity:
                    waiting.append((doc, full * capacity, ids[4 * full * capacity :], n))
                    total += n - full * capacity
                if total >= block * capacity:
                    yield flush()
        if waiting:
            yield flush()

    return docs.select(key, text).mapInArrow(run, schema)
