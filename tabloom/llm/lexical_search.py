"""Ranked lexical search: the best documents for each of many query items.

One pass over the texts notes how often each document holds each query term.  For
ranking, the documents of a slice are grouped by which of an item's terms they
hold.  Such a mask limits the score of its documents, so masks are evaluated from
the highest limit down, and those below the tenth best score are left alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm.spread import settled
from tabloom.sources.tables import read_table

TOP = 10
SLICE_ROWS = 2000
BLOCK_ITEMS = 256
LAST_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last among equals

# ASCII letters, in lower case, digits and all bytes beyond ASCII make terms; others part them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and ``terms`` with ``counts`` for those in ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sizes, terms, counts = [], [], []
                for text in part.column("text"):
                    found = terms_of(text.as_py())
                    sizes.append(len(found))
                    known = np.fromiter((p for p in map(places.get, found) if p is not None), np.int32)
                    values, times = np.unique(known, return_counts=True)
                    terms.append(values)
                    counts.append(times)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Best:
    """The highest-scoring documents of one item so far, equal scores by ascending id."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:TOP]
        self.scores, self.ids = scores[order], ids[order]

    def least(self) -> int:
        """The score that a further document needs at least."""
        return int(self.scores[-1]) if len(self.scores) == TOP else 1

    def search(self, values: np.ndarray, ids: np.ndarray) -> None:
        """Take in a slice of documents (rows of ``values``), given what each term adds to each score."""
        packed = np.ascontiguousarray(np.packbits(values > 0, axis=1))
        masks, member = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_inverse=True)
        held = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=values.shape[1])
        limits = held @ values.max(axis=0)
        order, sizes = np.argsort(-limits), np.bincount(member, minlength=len(masks))
        # The first masks give a score to beat; of the others, those that can't are left out.
        first = order[:np.searchsorted(np.cumsum(sizes[order]), TOP) + 1]
        chosen = np.zeros(len(masks), bool)
        chosen[first] = True
        for wanted in (chosen, ~chosen):
            rows = np.flatnonzero((wanted & (limits >= self.least()))[member])
            scores = values[rows].sum(axis=1)
            good = scores >= self.least()
            self.add(scores[good], ids[rows[good]])


def ranked(counts: DataFrame, items: dict[object, np.ndarray], weights: np.ndarray,
           documents: int, total: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best documents in each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(terms) for terms in items.values()]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = part.column("doc_id").fill_null(LAST_ID).to_numpy()
                owner = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                term = part.column("terms").flatten().to_numpy()
                times = part.column("counts").flatten().to_numpy()
                length = 10 + 90 * part.column("n").to_numpy() * documents // max(total, 1)
                adds = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[owner]))
                for first in range(0, len(best), BLOCK_ITEMS):
                    block = best[first:first + BLOCK_ITEMS]
                    used = np.unique(np.concatenate([b.terms for b in block]))
                    here = np.isin(term, used)
                    values = np.zeros((len(ids), len(used)), np.int64)
                    values[owner[here], np.searchsorted(used, term[here])] = adds[here]
                    for b in block:
                        b.search(values[:, np.searchsorted(used, b.terms)], ids)
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            ids = np.concatenate([b.ids for b in best])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(ids, mask=ids == LAST_ID),
                 pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def search(items: DataFrame, docs: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ten best documents for each item.

    Rare terms weigh more, further occurrences add ever less, and long documents
    need more of them.  Only scores above 0 count, and of equal ones the smaller
    ``doc_id``, an integer, comes first, null last.  Rows that repeat an ``item_id`` are one
    item with the terms of all.  Items without terms and null texts find nothing.

    The items are a stated query set: their terms are held on the driver and sent to
    every task.  All documents take part, and none of their data comes to the driver
    but the number that hold each query term.
    """
    spark = docs.sparkSession
    asked: dict[object, set[bytes]] = {}
    for row in items.select("item_id", "text").toLocalIterator():
        asked.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    asked = {item: terms for item, terms in asked.items() if terms}
    places = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    counts = settled(term_counts(docs, places))
    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([weight(documents, holding.get(i, 0)) for i in range(len(places))], np.int64)
    wanted = {item: np.array(sorted(places[t] for t in terms)) for item, terms in asked.items()}
    names = spark.createDataFrame(list(enumerate(wanted)), f"item bigint, item_id "
                                  f"{items.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (ranked(counts, wanted, weights, documents, total)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
