"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables.  ``run`` writes every stage's result to shared storage
and starts the next one from there, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import byte_bpe, exact_dedup, files, mixing, near_dedup, quality_rules
from tabloom.llm.spread import matching
from tabloom.session import work_path
from tabloom.sources.tables import read_table


def _staying(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """The documents that ``copies`` keeps; of rows that repeat an id and its text, one.

    An id may stand for several texts, so rows are found by both.
    """
    marked = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))

    def among(kept: DataFrame) -> DataFrame:
        wanted = kept.select(F.col("doc_id").alias("_kept"), "text_sha256")
        return marked.join(wanted, F.col("doc_id").eqNullSafe(F.col("_kept"))
                           & (F.col("_digest") == F.col("text_sha256")), "left_semi")

    kept = copies.where("kept")
    return among(kept.where("group_size = 1")).unionByName(
        among(kept.where("group_size > 1")).dropDuplicates(["doc_id", "_digest"])).drop("_digest")


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules certified on the labels."""
    verdict = quality_rules.judge(docs, read_table(spark, tables_dir, "labels"))
    return matching(docs, verdict.where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return _staying(docs, exact_dedup.find_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return _staying(docs, near_dedup.find_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.rank_file())


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of the last one."""
    folder = work_path(spark, "corpus", fresh=True)
    docs, before = read_table(spark, tables_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            files.remove_made(before)
        before = path
    return docs
