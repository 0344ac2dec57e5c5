"""Mix sources to target weights in blocks of a fixed number of words.

The words of each source, document after document, form a stream cut into
blocks.  Every output shard draws how many blocks it takes from each source; the
draws run through a pseudorandom permutation of the source's blocks, pass after
pass, and a join on the block's index finds the documents behind them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.spread import permuted, running_total, settled
from tabloom.llm.text_stats import words_of
from tabloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
SEED = 11
SLOTS_A_ROW = 10_000
# A word with the white space after it, the first also with that before it.
SPACED_WORD = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def targets(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Share sum(sizes) by weight, but give no source more than ``most`` times its size.

    What a source can't take is shared anew among the others, until none is above.
    """
    result, left = [0.0] * len(sizes), float(sum(sizes))
    free = set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in full or free:
            result[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(result[i] for i in full)
        free -= full
    return result


def draw_counts(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard (row) takes from each source (column).

    Every shard makes a multinomial draw by the shares that are still owed, so
    that all shards together take exactly the quotas.
    """
    rng, owed = np.random.default_rng(seed), np.array(quotas, dtype=np.int64)
    drawn = np.zeros((shards, len(quotas)), dtype=np.int64)
    for shard in range(shards):
        places = -(-int(owed.sum()) // (shards - shard))
        while places:
            got = np.minimum(rng.multinomial(places, owed / owed.sum()), owed)
            drawn[shard] += got
            owed -= got
            places -= int(got.sum())
    return drawn


def document_key() -> Column:
    """The id, source and text (by its hash) of a document."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("mark"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
             block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS,
             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Documents with their share in the mix, and the slots of the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Sources in code-point order,
    null last, take the weights in turn.  The first table has ``row``, which tells rows
    apart even where they repeat an id, ``size`` in words, ``source``, ``source_size``, ``target``, ``source_no`` and ``start``, the place of the
    document's first word in its source.  The second has ``source_no``, ``block`` and
    ``uses``.  Blocks hold ``block_words`` words, the last of a source perhaps fewer.
    The sources must be few enough to list on the driver: they are what weights are
    declared for.  An empty table, or one without words, gives an empty mix.
    """
    spark = docs.sparkSession
    sized = settled(docs.select(document_key().alias("key"), "source", F.coalesce(
        F.size(words_of(F.coalesce("text", F.lit("")))), F.lit(0)).cast("bigint").alias("size")))
    sized = sized.withColumn("row", F.struct("key", F.monotonically_increasing_id().alias("n")))
    found = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["n"] for r in found]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(found))])
    blocks = [-(-n // block_words) for n in sizes]
    quotas = [round(aim * b / n) if n else 0 for aim, b, n in zip(aims, blocks, sizes)]
    sources = F.broadcast(spark.createDataFrame(
        [(i, r["source"], n, aim) for i, (r, n, aim) in enumerate(zip(found, sizes, aims))],
        "source_no int, _source string, source_size bigint, target double"))
    known = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_total(known, "size", "key", "start", within="source_no").drop("key")

    drawn = draw_counts(quotas, shards, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    draws = spark.createDataFrame(
        [(i, blocks[i], int(first[s, i]), int(drawn[s, i]))
         for s in range(shards) for i in range(len(found)) if drawn[s, i]],
        "source_no int, blocks bigint, first bigint, count bigint")
    end = F.col("first") + F.col("count") - 1
    runs = draws.select("source_no", "blocks", end.alias("end"), F.explode(
        F.sequence("first", end, F.lit(SLOTS_A_ROW).cast("bigint"))).alias("run"))
    slots = runs.repartition("source_no", "run").select("source_no", "blocks", F.explode(
        F.sequence("run", F.least(F.col("end"), F.col("run") + SLOTS_A_ROW - 1))).alias("slot"))
    passed = F.floor(F.col("slot") / F.col("blocks"))
    block = permuted(F.pmod("slot", "blocks"), F.col("blocks"),
                     F.concat_ws("/", F.lit(seed), "source_no", passed))
    uses = slots.groupBy("source_no", block.alias("block")).agg(F.count("*").alias("uses"))
    return placed, uses


def pieces(placed: DataFrame, uses: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The part of each document in each block of the mix.

    ``row``, ``uses``, and words ``skip`` to ``skip + words`` of the document.
    """
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = placed.where("size > 0").select(
        "row", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return parts.join(uses, ["source_no", "block"]).select(
        "row", "uses", (begin - F.col("start")).alias("skip"), (end - begin).alias("words"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``: words of it in the mix.

    Words count as often as the mix repeats them.  No document is taken more than
    three times; those without words are taken 0 times.
    """
    placed, uses = plan_mix(docs, **options)
    placed = settled(placed)
    taken = pieces(placed, uses, options.get("block_words", BLOCK_WORDS)).groupBy("row").agg(
        F.sum(F.col("uses") * F.col("words")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        "row.key.doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def runs(parts: DataFrame) -> DataFrame:
    """``row`` and ``runs``: per time that the mix takes from a document, its taken
    words, as structs of ``skip`` and ``words`` that each span neighbouring blocks."""
    passes = parts.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("skip", "words", "uses"))).alias("parts"),
        F.max("uses").alias("most")).select("row", "parts", F.explode(
            F.sequence(F.lit(1).cast("bigint"), "most")).alias("pass"))
    taken = passes.select("row", F.filter("parts", lambda p: p["uses"] >= F.col("pass")).alias("taken"))

    def end(part: Column) -> Column:
        return part["skip"] + part["words"]

    bounds = taken.select(
        "row",
        F.filter("taken", lambda p, i: ~end(F.get("taken", i - 1)).eqNullSafe(p["skip"])).alias("first"),
        F.filter("taken", lambda p, i: ~F.get("taken", i + 1)["skip"].eqNullSafe(end(p))).alias("last"))
    return bounds.groupBy("row").agg(F.flatten(F.collect_list(F.zip_with(
        "first", "last", lambda a, b: F.struct(
            a["skip"].alias("skip"), (end(b) - a["skip"]).alias("words"))))).alias("runs"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, in the columns of ``docs``: each document as often as it is taken.

    Where the mix takes only some blocks of a document, each run of neighbouring
    blocks is a row of its own, cut from the text with all white space up to the next
    word.  ``n_chars``, where there is such a column, follows the text.  Of rows that
    repeat an id, its source and its text, one stands for all in the other columns.
    """
    placed, uses = plan_mix(docs, **options)
    taken = runs(pieces(placed, uses, options.get("block_words", BLOCK_WORDS)))
    # In a struct, no column of the documents can clash with those of the mix.
    held = docs.select(F.struct("*").alias("doc"), document_key().alias("key")).dropDuplicates(["key"])
    spaced = held.join(taken.withColumn("key", F.col("row.key")), "key").withColumn(
        "spaced", F.regexp_extract_all("doc.text", F.lit(SPACED_WORD), F.lit(0)))
    mixed = spaced.select("doc", F.explode(F.transform("runs", lambda r: F.array_join(F.slice(
        F.col("spaced"), (r["skip"] + 1).cast("int"), r["words"].cast("int")), ""))).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_report(read_table(spark, tables_dir, "documents"))
