"""Runnable corpus jobs: each reads its tables in a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm import alignment, credentials, html_text, language, mixing, nearest, packing, pieces, quality, sharding, simhash
from shopworks.llm.tables import table

SHARDS = 8
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
SHINGLE_WORDS = 3
MAX_BITS = 3


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of eight shards of near equal bytes, with a checksum of its text."""
    docs = table(spark, folder, "documents").select("doc_id", F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.octet_length("text").alias("bytes"))
    placed = sharding.byte_shards(docs, F.coalesce("bytes", F.lit(0)) + 1, ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add what documents are mixed by: their ``topic``, and their words and end mark as ``tokens``."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1
    return docs.withColumns({"topic": mixing.topic_of(F.col("text")), "tokens": words})


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the documents towards tempered shares of sources, languages and topics."""
    docs = table(spark, folder, "documents")
    slim = with_mixing_columns(docs).select("doc_id", "source", "lang", "topic", "tokens", F.xxhash64("text").alias("text_hash"))
    return mixing.mix(slim, ["source", "lang", "topic"], ["doc_id", "text_hash"]).drop("text_hash")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the credentials in all documents, with the place and probability of each."""
    model = credentials.train(credentials.example_findings(spark))
    return credentials.find_secrets(table(spark, folder, "documents"), model).drop("text_hash")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates that it belongs to."""
    docs = simhash.fingerprints(table(spark, folder, "documents").select("doc_id", "text"), SHINGLE_WORDS).drop("text")
    groups = simhash.near_duplicates(docs, MAX_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records for language identification: the given language is declared, the source is the host."""
    none = F.lit(None).cast("string")
    return docs.withColumns({"declared": F.col("lang"), "suffix": none, "site": none, "host": F.col("source")})


def page_records(pages: DataFrame) -> DataFrame:
    """Pages as records for language identification, with their main text and the parts of their address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    labels = F.split("host", r"\.")
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1))
    read = pages.withColumns({"declared": F.nullif(declared, F.lit("")), "host": F.nullif(host, F.lit(""))})
    parts = read.withColumns({"suffix": F.element_at(labels, -1), "site": F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")})
    return html_text.extract(parts)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and every web page.

    A row has a ``doc_id`` or a ``page_id``; ``language`` is 'und' where no known language fits.
    """
    docs, pages = table(spark, folder, "documents"), table(spark, folder, "pages")
    columns = ["doc_id", "page_id", "declared", "suffix", "site", "host", "text"]
    records = document_records(docs).withColumn("page_id", F.lit(None).cast("long")).select(columns).union(
        page_records(pages).withColumn("doc_id", F.lit(None).cast("long")).select(columns))
    model = language.train_text_model(docs)
    return language.identify(records, model).select("doc_id", "page_id", "host", "declared", "language", "confidence")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and apply the current quality policy."""
    entries = quality.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.POLICIES["base"])).alias("base_failed"), quality.passes(quality.POLICIES["v2"]).alias("kept"), "failed",
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents' tokens into sequences; ``tokenizer`` is a vocabulary file."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer or default_tokenizer(), END_OF_TEXT, SEQUENCE_TOKENS)
    return piece_digests(pieces)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document with an end id, decode the ids again, and report digests of both."""
    both = pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary or default_pieces(), decoded="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def align_tokenizers(spark: SparkSession, folder: str, tokenizer: str | None = None, vocabulary: str | None = None) -> DataFrame:
    """Align the tokens of two vocabularies in every document, and rate their links by the counts of all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer or default_tokenizer(), vocabulary or default_pieces(), digests=True)
    scored = alignment.score_links(aligned)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract(table(spark, folder, "pages").select("page_id", "url", "html"))


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors in steps of 1 / ``scale``, as integers; without those that are null or hold null, NaN or infinity."""
    bad: Column = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product to every fiftieth vector."""
    vectors = integer_vectors(table(spark, folder, "embeddings"))
    index = nearest.build_index(vectors, "vec_id", "vector")
    return nearest.top_inner_products(index, vectors.where("vec_id % 50 = 0"), "vec_id", "vector", 5)
