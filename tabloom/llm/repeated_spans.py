"""Remove passages that occur more than once in a corpus.

Every document is factored against an index of the whole corpus.  A factor is a
longest run of words of which each window of 35 also starts somewhere else.

The index knows a window by its anchor, the 11 words in it with the least hash.
Neighbouring windows with the same anchor form a block of 35 to 59 words.  Equal
windows have equal anchors.  So an anchor that occurs once has no repeated window,
and a block that occurs elsewhere as a whole is part of a factor.  Only where an
anchor has different blocks, as at the ends of factors, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.near_dedup import mix
from tabloom.llm.spread import join_spread, loop_tables, settled
from tabloom.llm.text_stats import words_of
from tabloom.sources.tables import read_table

WINDOW = 35
ANCHOR = 11
SLICE_ROWS = 250
FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
ROW = "row struct<doc_id:{kind},mark:bigint>"


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on; empty if there are fewer."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i:i + n] * FACTORS[i]
    return mix(total)


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every possible anchor, and for each window the place of its own, the
    leftmost of equal ones."""
    found = grams(words, ANCHOR)
    if len(words) < WINDOW:
        return found, np.empty(0, np.int64)
    around = np.lib.stride_tricks.sliding_window_view(found, WINDOW - ANCHOR + 1)
    return found, around.argmin(axis=1) + np.arange(len(around))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            words = part.column("words")
            ends = np.cumsum(words.value_lengths().to_numpy())
            yield part, np.split(words.flatten().to_numpy().view(np.uint64), ends[:-1])


def _rows(part: pa.RecordBatch, columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """The row of each text, as often as it has values, beside these."""
    sizes = [len(values) for values in columns[0]]
    rows = part.column("row").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    return pa.RecordBatch.from_arrays([rows, *(pa.array(np.concatenate(c)) for c in columns)],
                                      ["row", *names])


def with_rows(docs: DataFrame) -> DataFrame:
    """``row``, which tells apart all but equal rows, and ``text``, empty for null."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("doc_id", F.xxhash64(text).alias("mark")).alias("row"), text.alias("text"))


def _hashed(texts: DataFrame, *others: str) -> DataFrame:
    return texts.select("row", *others, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))


def blocks_of(texts: DataFrame, row: str) -> DataFrame:
    """``row``, ``anchor``, ``block`` (a hash of its words) and the ``first`` and ``last`` window of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            found = []
            for text in words:
                hashes, own = anchors(text)
                places, first = np.unique(own, return_index=True)
                last = np.append(first[1:], len(own))[:len(first)] - 1
                windows = grams(text, WINDOW)
                # The first and the last window cover the block between them.
                ends = windows[first] * FACTORS[0] + windows[last] * FACTORS[1] + (last - first).astype(np.uint64)
                found.append((hashes[places].view(np.int64), mix(ends).view(np.int64), first, last))
            yield _rows(part, [*map(list, zip(*found))], ["anchor", "block", "first", "last"])

    return _hashed(texts).mapInArrow(run, f"{row}, anchor bigint, block bigint, first bigint, last bigint")


def windows_of(texts: DataFrame, row: str) -> DataFrame:
    """``row``, ``window`` (a hash) and ``start`` of the windows in the ``blocks`` of each text, which are
    arrays of their ``first`` and ``last`` window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            hashes, starts = [], []
            for text, firsts, lasts in zip(words, part.column("firsts"), part.column("lasts")):
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, firsts.values.to_numpy(), 1)
                np.add.at(change, lasts.values.to_numpy() + 1, -1)
                starts.append(np.flatnonzero(np.cumsum(change)))
                hashes.append(grams(text, WINDOW)[starts[-1]].view(np.int64))
            yield _rows(part, [hashes, starts], ["window", "start"])

    return _hashed(texts, "firsts", "lasts").mapInArrow(run, f"{row}, window bigint, start bigint")


def factors(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the factors of a text begin and end, from runs of repeated windows.

    The parse takes the longest run of words from each place: windows that start
    within the factor so far or right after it carry it on.
    """
    order = np.argsort(first)
    first, reach = first[order], np.maximum.accumulate(last[order]) + WINDOW
    new = np.flatnonzero(first[1:] > reach[:-1])
    return first[np.append(0, new + 1)], reach[np.append(new, len(reach) - 1)]


def factored(found: DataFrame, row: str) -> DataFrame:
    """``row``, ``begins`` and ``ends`` of its factors, from the ``first`` and ``last`` of repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [factors(*(np.array(list(part), np.int64) for part in zip(*runs.as_py())))
                     for runs in batch.column("runs")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array([s[i] for s in spans], pa.list_(pa.int64())) for i in (0, 1))],
                ["row", "begins", "ends"])

    runs = F.transform(F.collect_list(F.struct("first", "last")), lambda r: F.array(r["first"], r["last"]))
    return found.groupBy("row").agg(runs.alias("runs")).mapInArrow(
        run, f"{row}, begins array<bigint>, ends array<bigint>")


def repeated_runs(texts: DataFrame, row: str, rewritten: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``first`` and ``last``: runs of windows that each also start elsewhere."""
    blocks = rewritten(blocks_of(texts, row))
    kinds = rewritten(blocks.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")))
    whole = join_spread(blocks.select("row", "first", "last", "anchor", "block"),
                        kinds.where("n > 1").select("anchor", "block"), ["anchor", "block"])
    # Of equal blocks, one stands for all when windows are compared.
    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = join_spread(kinds.select("anchor", "one"), mixed, ["anchor"]).groupBy("one.row").agg(
        F.collect_list("one.first").alias("firsts"), F.collect_list("one.last").alias("lasts"))
    windows = rewritten(windows_of(texts.join(asked, "row"), row))
    shared = rewritten(windows.groupBy("window").count().where("count > 1").select("window"))
    single = join_spread(windows, shared, ["window"])
    return whole.select("row", "first", "last").unionByName(
        single.select("row", F.col("start").alias("first"), F.col("start").alias("last")))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.

    A word goes if it lies in a window of 35 words that also starts elsewhere, be it in
    the same document; all occurrences go, the first included.  Words are runs of
    characters other than ASCII white space.  Texts of fewer than 35 words stay as they are,
    null and blank ones become empty.  Rows that repeat an id and its text count as
    repeats of each other.  Other columns play no part.
    """
    row = ROW.format(kind=docs.schema["doc_id"].dataType.simpleString())
    texts = with_rows(docs)
    with loop_tables(docs.sparkSession) as rewritten:
        spans = settled(factored(repeated_runs(texts, row, rewritten), row))
    known = texts.join(spans, "row", "left").withColumn("words", words_of(F.col("text")))
    begins, ends = (F.coalesce(c, F.array().cast("array<bigint>")) for c in ("begins", "ends"))
    # What stays lies between the end of one factor and the beginning of the next.
    kept = F.zip_with(F.concat(F.array(F.lit(0).cast("bigint")), ends),
                      F.concat(begins, F.array(F.size("words").cast("bigint"))),
                      lambda a, b: F.slice("words", (a + 1).cast("int"), (b - a).cast("int")))
    cut = known.select("row", F.size("words").cast("bigint").alias("n_words"), F.flatten(kept).alias("kept"))
    return cut.select("row.doc_id", "n_words", (F.col("n_words") - F.size("kept")).alias("n_removed"),
                      F.array_join("kept", " ").alias("kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are repeated passages, and a digest of the rest."""
    return drop_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
