"""Sharding, near duplicates, quality, packing and token files against plain versions of the same rules."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopworks.llm import packing, quality, sharding, simhash
from shopworks.llm.token_counts import document_lengths
from shopworks.session import run_dir

SPACE = re.compile(r"[\x20\x09-\x0D]+")

#: Texts made up for these tests: nulls, blanks, copies, odd white space and one long text.
TEXTS = [
    None, "", " \n\t ", "one", "one two", "one two", "Ä b c\x0bd", "a  b\r\nc d", "a b a b a b a b", "line\nline\n\nother\n line",
    "# * $ % & | < > !", " ".join(f"w{i % 97}x{i}" for i in range(30_000)), "😀 é ß " * 40, "<|endoftext|> a  <|endoftext|>",
    *(" ".join(f"t{j}{i}" for i in range(300)) for j in range(5)),
    *(" ".join(f"t{j}{i}" for i in range(300)) + f" more{j}" for j in range(5)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)] + [(3, "one", "x", 0), (None, "one two", None, 1), (None, None, None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, size int").repartition(3)


def words_of(text):
    return [w for w in SPACE.split(text or "") if w]


def test_shards_are_contiguous_and_near_equal(docs):
    rows = sharding.byte_shards(docs, F.octet_length("text") + 1, ["doc_id"], 4).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    at = 0
    for r in sorted(rows, key=lambda r: r["first_byte"] + (r["size"] > 0) / 2):
        assert r["first_byte"] == at
        at += r["size"]
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(s - total / 4) <= largest for s in sizes.values())
    by_place = [r["shard"] for r in sorted(rows, key=lambda r: (r["first_byte"], r["slot"]))]
    assert by_place == sorted(by_place)


def plain_fingerprint(text, size=3):
    words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_plain_rule():
    for text in [t for t in TEXTS if len(t or "") < 5000]:
        assert simhash.fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_long_texts_are_hashed_in_blocks():
    words = TEXTS[11].encode().split()
    whole = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    assert [s for part in simhash._shingles(TEXTS[11].encode(), 3, step=1000) for s in part] == whole


@pytest.mark.parametrize("max_bits", [0, 1, 3, 5])
def test_close_pairs_are_all_found(spark, max_bits):
    draw = np.random.default_rng(max_bits)
    base = draw.integers(-(2**63), 2**63 - 1, 12)
    prints = {0, -1, *map(int, base)}
    for value in base:
        for _ in range(8):
            flips = draw.choice(64, draw.integers(1, 7), replace=False)
            bits = sum(1 << int(b) for b in flips)
            prints.add(int(np.uint64(int(value) % 2**64 ^ bits).astype(np.int64)))
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert {(r["a"], r["b"]) for r in found.collect()} == expected


def test_components_follow_long_chains(spark):
    order = np.random.default_rng(5).permutation(60).tolist()
    pairs = [tuple(sorted(p)) for p in zip(order[:40], order[1:40])] + [tuple(sorted(p)) for p in zip(order[40:], order[41:])]
    roots = {r["node"]: r["root"] for r in simhash.connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert roots == {x: min(part) for part in (order[:40], order[40:]) for x in part}


def test_near_duplicate_groups(docs):
    rows = simhash.near_duplicates(simhash.fingerprints(docs, 3), 3).collect()
    assert len(rows) == docs.count()
    prints = {r["fingerprint"] % 2**64 for r in rows}
    root = {p: p for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
    groups = defaultdict(list)
    for r in rows:
        groups[root[r["fingerprint"] % 2**64]].append(r)
    for group in groups.values():
        ids = [r["doc_id"] for r in group if r["doc_id"] is not None]
        assert {r["component_id"] for r in group} == {min(ids, default=None)}
        assert [r["doc_id"] for r in group if r["is_first"]] == [min(ids, default=None)]


def test_one_row_of_each_group_stays(docs):
    groups = simhash.near_duplicates(simhash.fingerprints(docs, 3), 3).where("is_first").collect()
    kept = simhash.without_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(r["doc_id"]) for r in groups)
    # Columns may have any names, and repeated rows count once.
    named = docs.select("doc_id", "text", *[F.lit(1).alias(c) for c in ("first", "row", "root", "a", "b", "kept", "key")])
    assert simhash.without_near_duplicates(named.union(named), 3, 3).count() == len(groups)
    assert simhash.near_duplicates(simhash.fingerprints(named, 3), 3).where("is_first").count() == len(groups)
    assert simhash.without_near_duplicates(docs.limit(0), 3, 3).count() == 0


def plain_measures(text):
    words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_policies(docs):
    rows = quality.ledger(docs).collect()
    by_id = {i: plain_measures(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        if r["doc_id"] is not None:
            assert tuple(r[m] for m in quality.MEASURES[:5]) == by_id[r["doc_id"]]
        assert (r["failed"] & 1 == 1) == (r["n_words"] < 50)
        assert (r["failed"] & 2 == 2) == (100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_ablation_counts_what_a_rule_alone_rejects(docs):
    entries = quality.ledger(docs)
    failed = [r["failed"] for r in entries.collect()]
    policy = quality.POLICIES["v2"]
    bits = {name: quality.mask([name]) for name in policy}
    expected = {n: (sum(f & b != 0 for f in failed), sum(f == b for f in failed)) for n, b in bits.items() if any(f & b for f in failed)}
    found = {r["rule"]: (r["rejected"], r["only"]) for r in quality.ablation(entries, policy).collect() if r["rejected"]}
    assert found == expected


@pytest.fixture(scope="module", params=["json", "tiktoken"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k.{request.param}")


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, tokenizer, 1, 2048).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(TEXTS):
        if i == 3:  # this row stands in the table twice
            continue
        own = sorted(documents[i], key=lambda p: p["start"])
        expected = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p["ids"] for p in own) == expected
        assert {p["doc_tokens"] for p in own} == {len(expected) // 4}
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(1).integers(1, 2048, 300).tolist()
    found = packing.windows(sizes, 2048)
    assert sorted(i for w in found for i in w) == list(range(300))
    assert max(sum(sizes[i] for i in w) for w in found) <= 2048
    assert len(found) <= 1.06 * sum(sizes) / 2048
    assert packing.windows([2048, 2048, 1], 2048) and packing.windows([], 2048) == []


def test_lengths_of_token_files(spark):
    # Three made-up files as writers would leave them: cut anywhere by the blocks, one without a last end.
    draw = np.random.default_rng(2)
    ids = [draw.integers(0, 500, n).astype("<u2") for n in (0, 1, 40, 0, 700, 3, 64, 63, 65)]
    folder = run_dir(spark, "test-tokens")
    end = np.array([999], "<u2").tobytes()
    joined = end.join(x.tobytes() for x in ids)
    frame = spark.createDataFrame([(bytearray(joined),)], "ids binary").coalesce(1)
    frame.select(F.col("ids").cast("string").alias("value")).write.option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(folder)
    for block in (7, 64, 10_000):
        rows = document_lengths(spark, folder, 999, block_tokens=block).orderBy("start").collect()
        assert [r["n_tokens"] for r in rows] == list(map(len, ids))
        assert all(r["complete"] for r in rows)
        # As if the file were too large to be read whole: each block is then read at its place.
        assert document_lengths(spark, folder, 999, block_tokens=block, whole_bytes=100).orderBy("start").collect() == rows
    open_end = document_lengths(spark, folder, 1000, block_tokens=64).collect()
    assert [(r["start"], r["n_tokens"], r["complete"]) for r in open_end] == [(0, len(joined) // 2 + 1, False)]


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    assert sharding.byte_shards(none, F.octet_length("text"), ["doc_id"], 4).count() == 0
    assert simhash.near_duplicates(simhash.fingerprints(none, 3), 3).count() == 0
    assert quality.ledger(none).count() == 0
    assert packing.pack(none, tokenizer, 1, 2048).count() == 0


def test_checksum_is_unsigned(spark):
    assert spark.sql("SELECT crc32(encode('made up é', 'UTF-8'))").first()[0] == zlib.crc32("made up é".encode())
