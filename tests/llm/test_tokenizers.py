"""Encoding with pieces and alignment of two vocabularies, against the libraries and a plain version."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopworks.llm import alignment, jobs, pieces

#: Texts made up for these tests: blanks, special strings, the space mark, controls, other scripts, long runs.
TEXTS = [
    None, "", " ", "  a", "a  ", "▁", "one ▁ two", "a\x00b", "</s><s> <unk> <0x41>", "<|endoftext|> a", "½ñ ×÷", "😀é\n\n x_1",
    "a" * 5000, " " * 300, "東京都 に x", "١٢٣ अब", "word, Word.word;word", "don't  stop\t\r\n", "a" * 5000 + "b", "Größe und größer " * 900,
    "one two", "one two",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(vocabulary):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=vocabulary)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokenizers"))
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "  a", "again")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_ids_and_texts_equal_the_library(vocabulary, library):
    model = pieces.PieceModel(vocabulary, remembered=100)
    for text in filter(None, TEXTS):
        assert model.merge_short(text) == list(model.merge_long(text))
    for text in TEXTS:
        expected = library.encode(text or "", add_eos=True)
        assert pieces.id_lists(model.encode([text], end=True)).to_pylist() == [expected]
        assert model.decode(pa.array([expected, None])) == [library.decode(expected), None]


def test_ids_left_to_the_library(vocabulary, library, monkeypatch):
    model = pieces.PieceModel(vocabulary, remembered=100, merges=False)
    monkeypatch.setattr(model, "merge", None)
    for text in TEXTS:
        assert pieces.id_lists(model.encode([text])).to_pylist() == [library.encode(text or "")]


def test_any_text_and_any_ids(vocabulary, library):
    model = pieces.piece_model(vocabulary)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab ▁eEé.,\n0東😀'"), max_size=40) | st.text(max_size=20))
    def encodes(text):
        assert pieces.id_lists(model.encode([text])).to_pylist() == [library.encode(text)]

    encodes()
    draw = random.Random(4)
    ids = [[draw.choice([draw.randrange(262), draw.randrange(32000), 259, 28705]) for _ in range(draw.randrange(6))] for _ in range(3000)]
    assert model.decode(pa.array(ids)) == [library.decode(x) for x in ids]


def test_encoded_table(spark, folder, vocabulary, library):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count()
    assert all(r["ids"] == library.encode(r["text"] or "", add_eos=True) and r["decoded"] == (r["text"] or "").replace("▁", " ") for r in rows)
    assert pieces.decode(pieces.encode(docs.limit(0), vocabulary), vocabulary).count() == 0
    for r in jobs.encode_pieces(spark, folder).where("doc_id <> 3").collect():
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_eos=True)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def plain_alignment(text, first, second):
    """Spans of both sides, the groups between common ends, and all pairs of tokens that share bytes."""
    if not text or "▁" in text:
        return [], [], [], []
    whole, sides = (" " + text).encode(), []
    for ids, spell in ((first.encode(" " + text, add_special_tokens=False).ids, alignment.token_bytes(jobs.default_tokenizer(), jobs.default_pieces())[0]),
                       (second.encode(text), alignment.token_bytes(jobs.default_tokenizer(), jobs.default_pieces())[1])):
        at, spans = 0, []
        for i in ids:
            size = len(spell[i].as_py())
            assert whole[at : at + size] == spell[i].as_py()
            spans.append((at, at + size, i))
            at += size
        sides.append(spans)
    a, b = sides
    cuts = sorted({x[1] for x in a} & {x[1] for x in b})
    groups = [([x[2] for x in a if low < x[1] <= high], [x[2] for x in b if low < x[1] <= high]) for low, high in zip([0, *cuts], cuts)]
    links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
    return a, b, groups, links


@pytest.mark.parametrize("frequent", [1 << 17, 3])
def test_alignment_equals_the_plain_version(spark, folder, library, frequent):
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("length(text) < 1000 OR text IS NULL")
    texts = [r["text"] for r in docs.collect()]
    plain = {t: plain_alignment(t, first, library) for t in set(texts)}
    counts = Counter(link for t in texts for link in plain[t][3])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    aligned = alignment.align(docs.withColumn("copy", docs.text), jobs.default_tokenizer(), jobs.default_pieces(), digests=True)
    rows = alignment.score_links(aligned, frequent).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups, links = plain[r["copy"]]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert r["n_best"] == sum(counts[x] == highest[x[1]] for x in links)
        assert r["count_sum"] == sum(counts[x] for x in links)


def test_aligned_job(spark, folder):
    assert jobs.align_tokenizers(spark, folder).count() == len(TEXTS) + 2
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert alignment.score_links(alignment.align(none, jobs.default_tokenizer(), jobs.default_pieces())).count() == 0
