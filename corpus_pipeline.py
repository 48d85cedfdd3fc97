"""The corpus pipeline: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of the tables. All but the
last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm import credentials, jobs, language, mixing, packing, simhash
from shopworks.llm.tables import stored, table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's ``lang`` to its identified language; documents of no known language go.

    These include null and empty texts, and all documents if the ``documents`` table names no language at all.
    """
    records = jobs.document_records(docs.select(F.struct(*_others(docs)).alias("others"), "text", "lang", "source"))
    found = language.identify(records, language.train_text_model(table(spark, sf_dir, "documents")))
    known = found.where(F.col("language") != language.UNKNOWN)
    return _restored(known.withColumn("lang", F.col("language")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Texts without words, null ones included, are copies of one another.
    """
    return simhash.without_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays, and null texts stay null."""
    model = credentials.train(credentials.example_findings(spark))
    clean = credentials.redact(docs, credentials.find_secrets(docs, model))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards tempered token shares of sources, languages and topics.

    Null is a source and a language like others; a null or empty text counts as one token. Texts are measured
    twice, for the shares and for the draw, and not stored in between.
    """
    slim = docs.select(F.struct(*_others(docs)).alias("others"), "doc_id", "text", "lang", "source")
    return _restored(mixing.mix(jobs.with_mixing_columns(slim), ["source", "lang", "topic"], ["doc_id", "text"]), docs)


def _others(docs: DataFrame) -> list[str]:
    """The columns that no operator reads. They travel in a struct, where their names can't clash with new columns."""
    return [c for c in docs.columns if c not in ("text", "lang", "source")]


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, taken from the struct ``others`` where they went there."""
    others = _others(docs)
    return rows.select(*[F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a row for each piece, with its ids."""
    return packing.pack(docs, jobs.default_tokenizer(), jobs.END_OF_TEXT, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, each from the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
