"""Exact deduplication by content-defined chunks.

A rolling hash cuts each text into chunks at places that depend on the text
alone.  A keyed 128-bit digest identifies a chunk, and the ordered digests form
the document's recipe.  Whole documents never meet: recipes are compared, and
each distinct chunk moves once, to verify that no digest stands for two chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.spread import join_spread, settled
from tabloom.sources.tables import read_table

MIN_CHUNK = 1 << 10
MAX_CHUNK = 1 << 16
CUT_BITS = 12
GEAR = np.random.default_rng(2).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """Cut data after bytes where a hash of the last 32 bytes starts with 12 zero bits.

    Chunks have 1 to 64 KiB, the last one perhaps less; together they are the data.
    """
    if len(data) <= MIN_CHUNK:
        return [data]
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16):  # doubles the number of bytes that count
        older = rolling[:-span] << np.uint32(span)
        rolling[span:] += older
    found, start = [], 0
    for cut in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist():
        while cut - start > MAX_CHUNK:
            found.append(data[start:start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK:
            found.append(data[start:cut])
            start = cut
    while len(data) - start > MAX_CHUNK:
        found.append(data[start:start + MAX_CHUNK])
        start += MAX_CHUNK
    return [*found, data[start:]] if start < len(data) else found


def _digest(chunk: bytes, key: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16, key=b"%d" % key).digest()


def recipes(docs: DataFrame, key: int) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe``: the digests of the text's chunks, in order."""
    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [t.encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array((hashlib.sha256(d).hexdigest() for d in data), pa.string()),
                 pa.array((b"".join(_digest(c, key) for c in chunks(d)) for d in data), pa.binary())],
                ["doc_id", "text_sha256", "recipe"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cook, f"doc_id {kind}, text_sha256 string, recipe binary"))


def clashing(docs: DataFrame, key: int) -> DataFrame:
    """Digests that stand for more than one chunk; each distinct chunk moves once a task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list({c for t in batch.column("text").to_pylist() for c in chunks(t.encode())})
            yield pa.RecordBatch.from_arrays(
                [pa.array((_digest(c, key) for c in found), pa.binary()),
                 pa.array(found, pa.binary())], ["digest", "chunk"])

    return (docs.select(F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(cut, "digest binary, chunk binary").distinct()
            .groupBy("digest").count().where("count > 1"))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical as they are; null counts as empty.  Of equal
    texts the row with the largest ``doc_id`` stays, and only one of them where
    rows repeat an id.  Should two chunks ever share a digest, all recipes are
    made again with another key.
    """
    key = 0
    while not clashing(docs, key).isEmpty():
        key += 1
    known = settled(recipes(docs, key)).withColumn("row", F.monotonically_increasing_id())
    groups = settled(known.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size")))
    return join_spread(known, groups, ["recipe"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its group of identical texts and the one that stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))
