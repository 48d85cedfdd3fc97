"""Document lengths of flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopworks.llm.tables import stored


def _read(path: str, start: int, length: int) -> pa.Buffer:
    """``length`` bytes of a file from ``start`` on, or as many as are left."""
    store, inner = FileSystem.from_uri(quote(path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path, safe=":/@"))
    with store.open_input_file(inner) as file:
        file.seek(start)
        return file.read_buffer(length)


def _ends(end_id: int, dtype: str, block_tokens: int):
    """A scan of blocks (``path``, ``start``, ``ids``) for the positions of ``end_id``; null ``ids`` are read here."""
    width = np.dtype(dtype).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, ids in zip(batch.column("path"), batch.column("start").to_pylist(), batch.column("ids")):
                data = ids.as_buffer() if ids.is_valid else _read(path.as_py(), start * width, block_tokens * width)
                tokens = np.frombuffer(data, dtype, data.size // width)
                ends = pa.array([np.flatnonzero(tokens == end_id) + start], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()]), pa.array([start]), pa.array([len(tokens)]), ends], ["path", "start", "tokens", "ends"])

    return scan


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_tokens: int = 1 << 20, whole_bytes: int = 1 << 27,
) -> DataFrame:
    """The tokens of every document in the flat token files in ``folder``.

    A file is nothing but token ids of the numpy type ``dtype``; ``end_id`` closes each document. Files are
    cut into blocks of ``block_tokens`` ids, and each block is searched on its own. A running maximum of the
    last end in the blocks before tells where the document that a block opens with began.

    Returns ``path``, ``start`` (the place of the document's first id in the file) and ``n_tokens`` (without
    the end id). Ids after the last end of a file are a document that was cut off, marked by ``complete`` =
    false. Documents without tokens count 0; empty files and folders without files give no rows.

    Files may have any size. Spark reads those of up to ``whole_bytes`` as they are. Of larger ones, each task reads
    only its blocks, at their places in the file; their store must be one that pyarrow can open.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile").load(folder)
    starts = F.transform(F.sequence(F.lit(0), F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)), lambda i: i * block_tokens)
    cut = F.transform(starts, lambda i: F.struct(i.alias("start"), F.col("content").substr((i * width + 1).cast("int"), F.lit(block_tokens * width)).alias("ids")))
    blocks = files.where(f"length >= {width} AND length <= {whole_bytes}").select("path", F.explode(cut).alias("b")).select("path", "b.*")
    large = files.where(f"length >= {width} AND length > {whole_bytes}")
    large_bytes = large.agg(F.sum("length")).first()[0]  # one number, from the list of files
    if large_bytes:
        places = large.select("path", F.explode(starts).alias("start"), F.lit(None).cast("binary").alias("ids"))
        blocks = blocks.union(places.repartition(large_bytes // (1 << 27) + 1, "path", "start"))
    found = stored(blocks.mapInArrow(_ends(end_id, dtype, block_tokens), "path string, start long, tokens long, ends array<long>")
                   .withColumn("last_end", F.array_max("ends")), "token-ends")

    # One small row for each block; the documents themselves stay spread over all tasks.
    before = Window.partitionBy("path").orderBy("start")
    edges = found.select(
        "path", "start",
        F.coalesce(F.max("last_end").over(before.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(0)).alias("opened"),
        F.lead("start").over(before).isNull().alias("is_last"), (F.col("start") + F.col("tokens")).alias("stop"),
    )
    opened = found.select("path", "start", "ends", "last_end").join(edges, ["path", "start"])
    # A file's last block also closes what has no end, if any ids are left there.
    rest = F.greatest("opened", F.coalesce(F.col("last_end") + 1, F.lit(0)))
    closed = F.concat("ends", F.when(F.col("is_last") & (rest < F.col("stop")), F.array("stop")).otherwise(F.array().cast("array<long>")))
    starts = F.concat(F.array("opened"), F.transform("ends", lambda e: e + 1))
    return (
        opened.select("path", "ends", starts.alias("starts"), F.posexplode(closed).alias("i", "end"))
        .select("path", F.get("starts", "i").alias("start"), "end", (F.col("i") < F.size("ends")).alias("complete"))
        .select("path", "start", (F.col("end") - F.col("start")).alias("n_tokens"), "complete")
    )
