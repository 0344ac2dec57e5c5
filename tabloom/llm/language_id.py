"""Language of web pages from several kinds of evidence.

A naive Bayes model over letter triples says how likely the visible text is in
each language.  Its first guesses, counted over all pages, show what declared
markup languages and address suffixes are worth and which languages a host
serves.  Host counts are smoothed towards those of their domain, and these towards
all pages, so a host with one page says little and a large one much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.spread import join_spread, settled
from tabloom.sources.tables import read_table

BUCKETS = 1 << 15
TEXTS_A_LANGUAGE = 5_000
MIN_TEXTS = 5
# Neighbouring triples overlap, so the text counts for less than their number suggests.
TEXT_WEIGHT = 0.2
SMOOTHING = 5.0


def triples(text: str) -> np.ndarray:
    """Hash buckets of all runs of three characters, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77)
             + codes[2:] * np.uint64(0xC2B2AE3D))
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def fit_text_model(docs: DataFrame, most: int = TEXTS_A_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of each bucket (rows) in them (columns).

    Learns from whole texts whose ``lang`` is known, about ``most`` of each language, chosen
    by a hash of their id; of rare languages all texts count.  Languages with fewer
    than five texts are left out.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    texts = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("texts")))  # a row per language
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(texts, "lang").where(chance * F.col("texts") < most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                held = seen.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                held[:-1] += np.bincount(triples(text), minlength=BUCKETS)
                held[-1] += 1
        for lang, held in seen.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(held[used])],
                ["lang", "bucket", "n"])

    counts = settled(sample.select("lang", "text").mapInArrow(
        count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")))
    langs = sorted(r["lang"] for r in counts.where(
        (F.col("bucket") == BUCKETS) & (F.col("n") >= MIN_TEXTS)).collect())
    table = np.full((BUCKETS, len(langs)), 0.5)
    for r in counts.where(F.col("lang").isin(langs) & (F.col("bucket") < BUCKETS)).collect():
        table[r["bucket"], langs.index(r["lang"])] += r["n"]
    return langs, np.log(table / table.sum(axis=0))


def visible_text(html: Column) -> Column:
    """The text of a page without markup, scripts, navigation and footers."""
    hidden = r"(?is)<(script|style|head|nav|footer)\b.*?</\1\s*>|<!--.*?-->"
    return F.regexp_replace(F.regexp_replace(html, hidden, " "), r"<[^>]*>|&\w+;", " ")


def text_scores(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Replace ``text`` by ``scores``, its log-likelihood in each language."""
    _, table = model
    rest = [f for f in pages.schema.fields if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([table[triples(t)].sum(axis=0).tolist()
                               for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), scores],
                                             [*(f.name for f in rest), "scores"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return pages.mapInArrow(score, f"{columns}, scores array<double>")


def _best(scores: Column) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def identify(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """One row per page: ``page_id``, ``lang``, ``confidence``, and what led to it:
    ``text_lang``, ``declared``, ``suffix`` and ``host``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Missing evidence counts as a value of
    its own.  A page without any letter in its text has no first guess: it is judged by
    the rest and counts for no other page.  A page's own first guess never supports itself.  Without any language to choose from, ``lang`` is null.
    """
    langs, _ = model
    html, url = F.coalesce("html", F.lit("")), F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://([^/:?#]*)", 1)
    told = pages.select(
        "page_id", F.lower(F.regexp_extract(html, r"(?is)<html[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
        .alias("declared"), host.alias("host"), visible_text(html).alias("text"))
    told = told.withColumns({"suffix": F.substring_index("host", ".", -1),
                             "domain": F.substring_index("host", ".", -2),
                             "written": F.col("text").rlike(r"\p{L}")})
    if not langs:
        none = F.lit(None).cast("string")
        return told.select("page_id", none.alias("lang"), F.lit(0.0).alias("confidence"),
                           none.alias("text_lang"), "declared", "suffix", "host")
    known = settled(text_scores(told, model)).withColumn(
        "guess", F.when(F.col("written"), _best(F.col("scores"))))
    each = range(len(langs))

    def counted(*keys: str) -> DataFrame:
        return settled(known.groupBy(*keys).agg(F.array(*[
            F.count_if(F.col("guess") == i).cast("double") for i in each]).alias("n")))

    total = counted().first()["n"] or [0.0] * len(langs)
    everywhere = [(n + 1) / (sum(total) + len(langs)) for n in total]
    for key in ("declared", "suffix", "domain", "host"):
        known = join_spread(known, counted(key).withColumnRenamed("n", f"{key}_n"), [key])

    def others(key: str, i: int) -> Column:
        return F.col(f"{key}_n")[i] - F.when(F.col("guess") == i, 1.0).otherwise(0.0)

    def log_posterior(i: int) -> Column:
        prior = F.lit(everywhere[i])
        for key in ("domain", "host"):
            size = F.aggregate(f"{key}_n", F.lit(0.0), lambda a, b: a + b) - F.col("written").cast("int")
            prior = (others(key, i) + SMOOTHING * prior) / (size + SMOOTHING)
        shown = [F.log((others(key, i) + SMOOTHING * everywhere[i]) / (total[i] + SMOOTHING))
                 for key in ("declared", "suffix")]
        text = F.when(F.col("written"), TEXT_WEIGHT * F.col("scores")[i]).otherwise(0.0)
        return text + F.log(prior) + shown[0] + shown[1]

    fused = known.withColumn("fused", F.array(*map(log_posterior, each)))
    top = F.array_max("fused")
    names = F.array(*map(F.lit, langs))
    return fused.select(
        "page_id", names[_best(F.col("fused"))].alias("lang"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("confidence"),
        F.get(names, F.col("guess")).alias("text_lang"), "declared", "suffix", "host")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with a text model learned from the documents."""
    return identify(read_table(spark, tables_dir, "pages"),
                    fit_text_model(read_table(spark, tables_dir, "documents")))
