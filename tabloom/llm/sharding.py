"""A reproducible shuffle of documents into shards of equal row counts.

Documents get global row numbers by id; a keyed Feistel permutation of these
numbers gives each row its place in the shuffled order.  Shard and slot follow
from the place, so any row's position can be computed without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.spread import permuted, running_total, settled
from tabloom.sources.tables import read_table

SHARDS = 16
SEED = "shuffle-1"


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: str = SEED) -> DataFrame:
    """One row per document with its ``shard`` and its ``slot`` there, counted from 0.

    Row counts of shards differ by one at most (``law`` is ``rows``), which no
    assignment by id alone could promise, so ``grown_shard`` is null.  ``size`` is
    the UTF-8 length plus 1, ``text_crc32`` the unsigned CRC of the text; null
    texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = settled(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).alias("_one")))
    total = sized.count()
    numbered = running_total(sized, "_one", "doc_id", "_number")
    placed = settled(numbered.withColumn("_number", permuted(
        F.col("_number"), F.lit(total).cast("bigint"), F.lit(seed))))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("_number", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_number") / shards).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a seeded global shuffle."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
