"""Encoding and decoding of texts with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: What vocabularies write for a space. Here it is a space, in texts too, as it means the same to them.
MARK = "▁"

#: Ways to cut a text into parts, finest first. One is safe for a vocabulary if it cuts none of its pieces.
LETTER = "A-Za-zÀ-ɏ"
PARTS = (rf" *(?:[^{LETTER} ]*[{LETTER}]+|[^{LETTER} ]+)| +", r" *[^ ]+| +", r"(?s).+")

codecs.register_error("replace_each_byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """The pieces of a merge-type vocabulary with byte fallback that changes no characters but spaces.

    The parts that texts are cut into are merged once and remembered. Once those in ``known`` have ``remembered``
    characters, they become ``older``, and only those that come up again are kept. Without ``merges``, new parts are left
    to the library alone, which takes less time.
    """

    def __init__(self, path: str, remembered: int = 1 << 21, merges: bool = True):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i).replace(MARK, " ") for i in ids]
        self.end_id = self.library.eos_id()
        self.silent = {i for i in ids if self.library.is_control(i)}
        bytes_of = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        plain = [i for i in ids if i not in self.silent and not self.library.is_byte(i) and not self.library.is_unknown(i)]
        self.ids = {names[i]: i for i in plain}
        self.ranks = {names[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = [bytes_of[b] for b in range(256)]
        self.surfaces = [b"" if i in self.silent else " ⁇ ".encode() if self.library.is_unknown(i) else names[i].encode() for i in ids]
        for b, i in bytes_of.items():
            self.surfaces[i] = bytes([b])
        self.spelled = pa.array(self.surfaces, pa.large_binary())
        self.spaced = {i for i in plain if names[i][0] == " "}
        self.parts = next(p for p in map(re.compile, PARTS) if all(len(p.findall(name)) == 1 for name in self.ids))
        self.remembered, self.held, self.merges = remembered, 0, merges
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """The ids of a part of a text.

        All adjacent pairs of symbols that form a piece wait in an agenda, the highest score first and then the
        leftmost. Merging a pair puts its new neighbours on the agenda.
        """
        found = []
        for symbol in self.merge_short(part) if len(part) <= 40 else self.merge_long(part):
            known = self.ids.get(symbol)
            if known is None:
                found += [self.byte_ids[b] for b in symbol.encode()]
            else:
                found.append(known)
        return found

    def merge_short(self, part: str) -> list[str]:
        """The pieces of a few letters. Scanning so short an agenda takes less time than keeping it as a heap."""
        symbols, rank, never = list(part), self.ranks.get, float("inf")
        agenda = [rank(pair, never) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + pair, never)
            if i < len(agenda):
                agenda[i] = rank(pair + symbols[i + 1], never)
        return symbols

    def merge_long(self, part: str) -> Iterator[str]:
        """The pieces of any text. A pair whose symbols have changed since it came on the agenda is stale."""
        symbols, ranks, size = list(part), self.ranks, len(part)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j == size or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (wider := pair + symbols[k]) in ranks:
                    heapq.heappush(agenda, (ranks[wider], i, wider))
            if (h := before[i]) >= 0 and (wider := symbols[h] + pair) in ranks:
                heapq.heappush(agenda, (ranks[wider], h, wider))
        return filter(None, symbols)

    def learn(self, parts: Iterable[str]) -> None:
        """Merge and remember new parts, and compare them with the library, or take its ids.

        The library puts a space before every text that isn't empty. A part that is no more than a space or starts with
        something else is therefore checked behind a line feed, whose ids are known.
        """
        parts = list(parts)
        self.held += sum(map(len, parts))
        self.known.update((part, self.older[part]) for part in parts if part in self.older)
        new = [part for part in parts if part not in self.known]
        own = [self.merge(part) if self.merges else None for part in new]
        start = self.library.encode("\n")
        alone = [len(part) > 1 and part[0] == " " for part in new]
        checked = [part[1:] if whole else "\n" + part for part, whole in zip(new, alone)]
        for part, ids, whole, theirs in zip(new, own, alone, self.library.encode(checked, num_threads=1)):
            before = [] if whole else start
            found = theirs[len(before):]
            if theirs[:len(before)] != before or self.merges and ids != found:
                raise ValueError(f"the vocabulary doesn't merge {part[:80]!r} by scores alone")
            self.known[part] = array("i", found).tobytes()

    def encode(self, texts: list[str | None], end: bool = False) -> list[bytes]:
        """Each text's ids as 32-bit integers, with the end id behind them if ``end``."""
        last = np.array([self.end_id] * end, np.int32).tobytes()
        if self.held > self.remembered:
            self.held, self.known, self.older = 0, {}, self.known
        cut = [self.parts.findall(" " + text.replace(MARK, " ")) if text else [] for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) + last for parts in cut]

    def decode(self, lists: pa.Array) -> list[str | None]:
        """The text of each list of ids, null for null.

        A text lacks the space before its first piece. Control ids have no text, and broken bytes become U+FFFD.
        """
        ids, sizes = pc.list_flatten(lists), pc.fill_null(pc.list_value_length(lists), 0)
        spelled = pc.take(self.spelled, ids)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy())])
        bounds = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
        joined = b"" if spelled.buffers()[2] is None else spelled.buffers()[2].to_pybytes()
        ids, places, bounds, found = ids.to_numpy(), ends[bounds].tolist(), bounds.tolist(), []
        for valid, start, end, low, high in zip(lists.is_valid().to_pylist(), bounds, bounds[1:], places, places[1:]):
            while start < end and ids[start] in self.silent:
                start += 1
            spaced = start < end and ids[start] in self.spaced
            found.append(joined[low + spaced : high].decode("utf-8", "replace_each_byte") if valid else None)
        return found


@cache
def piece_model(path: str, merges: bool = True) -> PieceModel:
    """The vocabulary in the file ``path``, read once in each process."""
    return PieceModel(path, merges=merges)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose values of ``column`` have about ``size`` bytes, or one row."""
    for batch in batches:
        start = held = 0
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for row, length in enumerate(lengths):
            if held and held + length > size:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        yield batch.slice(start)


def id_lists(found: list[bytes]) -> pa.ListArray:
    """Lists of ids from their bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", end: bool = True, decoded: str | None = None) -> DataFrame:
    """Add each text's ids in the vocabulary file ``vocabulary``, with an end id behind them if ``end``.

    The column is called ``ids``; an input column of that name is replaced, and all others are kept. A null or empty
    text has the end id alone. Strings of special pieces are encoded as ordinary text. With ``decoded``, a column of that
    name has the text that the ids give, as from ``decode``.
    """
    added = [StructField(ids, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])
    docs = docs.drop(*(f.name for f in added if f.name != text))
    schema = StructType([*docs.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(vocabulary)
        for batch in slices(batches, text):
            found = [id_lists(model.encode(batch.column(text).to_pylist(), end))]
            if decoded:
                found.append(pa.array(model.decode(found[0]), pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], schema.names)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's ``ids``; null for null. An input column called like ``text`` is replaced."""
    docs = docs.drop(text)
    schema = StructType([*docs.schema.fields, StructField(text, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(vocabulary)
        for batch in batches:
            found = pa.array(model.decode(batch.column(ids)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], schema.names)

    return docs.mapInArrow(run, schema)
