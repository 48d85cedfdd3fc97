"""Each stage of the corpus pipeline on a small table, made up for these tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up
ENGLISH = "The river runs past the old mill, and people of the town walk there in the evening when the weather is good. " * 3
FRENCH = "La rivière passe devant le vieux moulin, et les gens de la ville y marchent le soir quand il fait beau temps. " * 3

#: Columns that have the names of columns made inside the stages.
CLASHING = ["host", "site", "suffix", "declared", "topic", "tokens", "places", "first", "others", "language", "probability"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(1, ENGLISH, "en", "web"), (2, FRENCH, "fr", "web"), (3, ENGLISH, "en", None), (3, ENGLISH, "en", None), (4, None, "en", "web"),
            (5, "", None, "web"), (None, FRENCH + "Voilà tout ce que je sais de ce moulin et de ses meuniers.", None, "books"),
            (7, f'Set api_key = "{KEY}" before you start the service, and keep the rest of this page to yourself.', "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({"n_chars": F.length("text").cast("long"), **{c: F.lit(c) for c in CLASHING}})
    path = str(tmp_path_factory.mktemp("pipeline"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def apply(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[c] == c for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).count() == 0
    return rows


def test_languages(spark, folder):
    rows = apply(spark, folder, pipeline.identify_languages)
    assert sorted((str(r["doc_id"]), r["lang"]) for r in rows) == [("1", "en"), ("2", "fr"), ("3", "en"), ("3", "en"), ("7", "en"), ("None", "fr")]


def test_near_duplicates(spark, folder):
    kept = [r["doc_id"] for r in apply(spark, folder, pipeline.drop_near_duplicates)]
    assert kept.count(1) == 1 and 3 not in kept and kept.count(4) == 1 and 5 not in kept and {2, 7} <= set(kept)


def test_secrets(spark, folder):
    rows = apply(spark, folder, pipeline.redact_secrets)
    before = spark.read.parquet(f"{folder}/documents.parquet").collect()
    changed = lambda t: t and t.replace(KEY, "[SECRET]")
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in rows) == sorted((str(r["doc_id"]), str(changed(r["text"]))) for r in before)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)


def test_mixing(spark, folder):
    rows = apply(spark, folder, pipeline.mix_sources)
    before = {(r["doc_id"], r["text"], r["source"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {(r["doc_id"], r["text"], r["source"]) for r in rows} <= before


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder)
    assert {"doc_id", "start", "length", "sequence_id"} <= set(pieces.columns)
    assert pieces.where("doc_id IN (3, 4, 5)").count() == 0
