"""Near-duplicate detection with dart-throwing MinHash signatures.

A text is a weighted set of five-word shingles.  Every unit of a shingle's weight
is a region that darts hit in an order fixed by the shingle alone; each dart
belongs to one of the signature's coordinates, and the earliest dart of each
coordinate stays.  Two texts agree in a coordinate as often as they are similar.
Texts that agree in a band of coordinates are compared by their shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.links import components
from tabloom.llm.spread import join_spread, loop_tables, matching, settled
from tabloom.llm.text_stats import words_of
from tabloom.sources.tables import read_table

SHINGLE = 5
SIMILAR = 0.8
BANDS, WIDTH = 36, 7
COORDINATES = BANDS * WIDTH
JOINED = 0.5  # another hub is worth its turn when the last one left no more than this share apart
PAIRS_A_COPY = 500
TEXTS_AT_ONCE = 500  # whose darts are held in memory together
SEED = 5
UNHIT = np.uint64(2**64 - 1)
Rewriter = Callable[[DataFrame], DataFrame]


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
FACTORS = np.random.default_rng(SEED).integers(1, 1 << 63, (BANDS, WIDTH), np.uint64) | np.uint64(1)


def regions(words: np.ndarray) -> np.ndarray:
    """The unit regions of a text, given its word hashes.

    A shingle has one region, and one more each time its count doubles.  Texts of
    one to four words are a single shingle.
    """
    n = max(len(words) - SHINGLE + 1, 1)
    parts = [words[i:i + n] * POWERS[i] for i in range(min(SHINGLE, len(words)))]
    found, counts = np.unique(mix(np.add.reduce(parts)), return_counts=True)
    result, level = [found], 1
    while (more := counts >= 2 << (level - 1)).any():
        result.append(mix(found[more] + np.uint64(level)))
        level += 1
    return np.concatenate(result)


def throw_darts(texts: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures (rows) of texts given by their regions; each must have one at least.

    In every region darts arrive at random intervals, ``coordinates`` of them per
    unit of time.  They are thrown until a time by which most texts have a dart
    for each coordinate; the few others go on for twice as long.
    """
    result = np.empty((len(texts), coordinates), np.uint32)
    todo, enough = np.arange(len(texts)), math.log(coordinates) + 4
    while len(todo):
        sizes = np.array([len(texts[i]) for i in todo])
        region = np.concatenate([texts[i] for i in todo])
        owner = np.repeat(np.arange(len(todo)), sizes)
        until = (enough / sizes)[owner]
        time, dart = np.zeros(len(region)), 0
        best = np.full(len(todo) * coordinates, UNHIT)
        while len(region):
            dart += 1
            thrown = mix(region + np.uint64(dart * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(((thrown >> np.uint64(11)) + 0.5) * 2.0**-53) / coordinates
            alive = time < until
            region, owner, until, time = region[alive], owner[alive], until[alive], time[alive]
            named = mix(thrown[alive])
            at = owner * coordinates + (named % np.uint64(coordinates)).astype(np.int64)
            # Times are positive, so their bits sort as they do; the dart's name breaks ties.
            when = time.astype(np.float32).view(np.uint32).astype(np.uint64)
            np.minimum.at(best, at, when << np.uint64(32) | named >> np.uint64(32))
        best = best.reshape(len(todo), coordinates)
        done = (best != UNHIT).all(axis=1)
        result[todo[done]] = best[done].astype(np.uint32)
        todo, enough = todo[~done], enough * 2
    return result


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A key for each band (column) of each signature (row): equal keys, equal coordinates."""
    bands = mix(signatures.astype(np.uint64)).reshape(-1, BANDS, WIDTH)
    return (bands * FACTORS).sum(axis=2, dtype=np.uint64).view(np.int64)


def _hashed_words(docs: DataFrame, *others: Column) -> DataFrame:
    return docs.select("doc_id", *others, F.transform(
        words_of(F.coalesce("text", F.lit(""))), lambda w: F.xxhash64(w)).alias("words"))


def _regions(batch: pa.RecordBatch) -> list[np.ndarray | None]:
    words = batch.column("words")
    flat = words.flatten().to_numpy().view(np.uint64)
    ends = np.cumsum(words.value_lengths().to_numpy())
    return [regions(w) if len(w) else None for w in np.split(flat, ends[:-1])]


def _digest(text: np.ndarray) -> bytes:
    return hashlib.blake2b(text.tobytes(), digest_size=16).digest()


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``digest`` of all shingles and ``keys`` of the bands; the
    last two are null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, TEXTS_AT_ONCE) for whole in batches
                      for i in range(0, whole.num_rows, TEXTS_AT_ONCE)):
            texts = _regions(batch)
            found = iter(band_keys(throw_darts([t for t in texts if t is not None])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sha256"),
                 pa.array((None if t is None else _digest(t) for t in texts), pa.binary()),
                 pa.array((None if t is None else next(found) for t in texts),
                          pa.list_(pa.int64()))], ["doc_id", "text_sha256", "digest", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return _hashed_words(docs, text_sha256).mapInArrow(
        run, f"doc_id {kind}, text_sha256 string, digest binary, keys array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``digest`` and ``held``, the shingles as 32-bit hashes, of each distinct text with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in _regions(batch) if t is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_digest, texts), pa.binary()),
                 pa.array((np.unique(t.astype(np.uint32)).view(np.int32) for t in texts),
                          pa.list_(pa.int32()))], ["digest", "held"])

    return (_hashed_words(docs).mapInArrow(run, "digest binary, held array<int>")
            .dropDuplicates(["digest"]))


def side_by_side(pairs: DataFrame, held: DataFrame, rewritten: Rewriter) -> DataFrame:
    """The pairs (``node``, ``hub``) with the shingles of both, ``held`` and ``other``.

    A hub of very many pairs is copied once for every few hundred of them, so that
    neither its pairs nor its shingles gather in one task.
    """
    parts = rewritten(pairs.groupBy("hub").agg(
        F.ceil(F.count("*") / PAIRS_A_COPY).cast("int").alias("parts")))
    dealt = join_spread(pairs, parts, ["hub"]).select(
        "node", "hub", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    others = parts.join(held.select(F.col("node").alias("hub"), F.col("held").alias("other")), "hub").select(
        "hub", "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(held, "node").join(others, ["hub", "part"])


def overlapping(pairs: DataFrame, held: DataFrame, rewritten: Rewriter) -> DataFrame:
    """``a`` and ``b``: the pairs (``node``, ``hub``) whose shingles overlap by at least 0.8."""
    common = F.size(F.array_intersect("held", "other"))
    return side_by_side(pairs, held, rewritten).where(
        common / (F.size("held") + F.size("other") - common) >= SIMILAR).select(
        F.col("node").alias("a"), F.col("hub").alias("b"))


def own_shares(held: DataFrame) -> DataFrame:
    """``node`` and ``own``: the share of its shingles that no other text has.  It is least for
    the texts in the middle of a family."""
    single = held.select("node", F.explode("held").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").count()
    return held.join(single, "node", "left").select(
        "node", (F.coalesce("count", F.lit(0)) / F.size("held")).alias("own"))


def by_differences(family: DataFrame, held: DataFrame, rewritten: Rewriter) -> DataFrame:
    """Pairs (``node``, ``hub``) of different groups that may be similar, among texts with a hub
    in common.  ``family`` has ``node``, its ``root`` and the ``hub`` it was compared with.

    Members of a family share most shingles, so these say nothing.  What counts is where
    a text differs from the hub: shingles that only one of the two has.  Let two texts
    have n and m shingles, a and b of them differences.  Their overlap is 0.8 or more
    when they differ from each other in (n + m) / 9 shingles at most, so they must share
    (a + b - (n + m) / 9) / 2 differences.  (If that is none, both are similar to the hub and
    in one group.)  With the rarest differences first, the first one they share comes
    early in both: in the first ninth of n for the text with the smaller a - n / 9,
    and in the first quarter for the other.
    """
    each = rewritten(side_by_side(family.select("node", "hub"), held, rewritten).select(
        "node", "hub", F.size("held").alias("n"), F.concat(
            F.array_except("held", "other"), F.array_except("other", "held")).alias("differences"))
        .join(family, ["node", "hub"]).select(
            "node", "hub", "root", "n", F.size("differences").alias("differ"),
            F.explode("differences").alias("shingle")))
    counts = rewritten(each.groupBy("hub", "shingle").agg(
        F.count("*").alias("count"), F.min("root").alias("least"), F.max("root").alias("most"))
        .where("least <> most").select("hub", "shingle", "count"))
    shared = rewritten(join_spread(each, counts, ["hub", "shingle"]).groupBy("node", "hub", "root", "n", "differ").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared")))

    def first(share: int, name: str) -> DataFrame:
        # Differences that no other group has come before all others.
        single = F.col("differ") - F.size("shared")
        early = F.greatest(F.floor(F.col("n") / share).cast("int") + 1 - single, F.lit(0))
        return shared.select("hub", F.struct("node", "root", "n", "differ", (
            9 * F.col("differ") - F.col("n")).alias("excess")).alias(name), single.alias("single"),
            F.posexplode(F.slice("shared", F.lit(1), early)).alias("place", "r")).select(
            "hub", "r.shingle", name,
            (F.col(f"{name}.differ") - F.col("single") - F.col("place")).alias(f"{name}_left"))

    needed = F.expr("(x.excess + y.excess) / 18")
    return rewritten(first(9, "x").join(first(4, "y"), ["hub", "shingle"]).where(
        F.expr("x.root <> y.root and (x.excess < y.excess or x.excess = y.excess and x.node < y.node)")
        & (F.expr("least(x.n, y.n)") >= SIMILAR * F.expr("greatest(x.n, y.n)"))
        & (F.least("x_left", "y_left") >= needed)).select(
        F.col("x.node").alias("node"), F.col("y.node").alias("hub")).distinct())


def link_similar(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a`` and ``b``: each text that is linked to others, but the smallest node of its
    group, and that node.

    Texts with a key in common are first compared with one hub, the most typical of
    them.  A key whose texts then lie in one group is done.  Where other texts are left,
    one of these is the next hub, as long as that joins many groups.  The rest is compared
    where texts differ from their first hub in the same way.  So every pair with a common
    key is compared, ruled out by its differences, or in one group already.
    """
    with loop_tables(docs.sparkSession) as rewritten:
        rows = texts.select("node", F.explode("keys").alias("key"))
        shared = rewritten(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
        keys = rewritten(join_spread(rows, shared, ["key"]).select("key", "node"))
        nodes = rewritten(texts.join(keys.select("node").distinct(), "node").select("node", "digest", "some_id"))
        held = rewritten(shingle_sets(matching(docs, nodes.select(F.col("some_id").alias("doc_id"))))
                       .join(nodes, "digest").select("node", "held"))
        keys = rewritten(keys.join(own_shares(held), "node").select(
            "key", "node", "own", F.col("node").alias("root"), F.lit(None).cast("bigint").alias("main"),
            F.lit(None).cast("bigint").alias("first")))
        groups, before, apart = None, math.inf, keys.count()
        while apart and apart <= JOINED * before:
            typical = F.min(F.struct("own", F.xxhash64("node"), "node", "root"))
            hubs = rewritten(keys.where("main is null or root <> main").groupBy("key").agg(typical.alias("hub"))
                           .select("key", F.col("hub.node").alias("hub"), F.col("hub.root").alias("hub_root")))
            met = rewritten(join_spread(keys, hubs, ["key"]).withColumn("first", F.coalesce("first", "hub")))
            # The first hub meets all texts of its key, later ones those outside the main group.
            pairs = rewritten(met.where("root <> hub_root and (main is null or root <> main)")
                            .select("node", "hub").distinct())
            groups = joined(groups, overlapping(pairs, held, rewritten), rewritten)
            keys = rewritten(met.drop("root", "main", "hub", "hub_root").join(
                groups.withColumnsRenamed({"a": "node", "b": "root"}), "node", "left")
                .withColumn("root", F.coalesce("root", "node")))
            mains = rewritten(keys.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
                F.count("*").alias("roots"), F.max_by("root", "n").alias("main")).where("roots > 1"))
            keys = rewritten(join_spread(keys, mains.select("key", "main"), ["key"]))
            before, apart = apart, mains.agg(F.coalesce(F.sum("roots"), F.lit(0))).first()[0]
        if apart:
            family = rewritten(keys.where("node <> first").select(
                "node", "root", F.col("first").alias("hub")).distinct())
            pairs = by_differences(family, held, rewritten)
            groups = joined(groups, overlapping(pairs, held, rewritten), rewritten)
        return settled(texts.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
                       if groups is None else groups)


def joined(groups: DataFrame | None, links: DataFrame, rewritten: Rewriter) -> DataFrame:
    """The groups, as ``components`` returns them, after further links."""
    return rewritten(components(links if groups is None else groups.unionByName(links)))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Two texts are linked when their weighted sets of shingles have a similarity of at
    least 0.8.  Texts are compared when they agree in a band of seven coordinates, which
    holds for over 99.9% of pairs with a similarity of 0.8.  Groups are all texts that
    links connect; the document with the largest ``doc_id`` stays, one row only where
    rows repeat an id.  Texts without words, null included, are in no group.

    Texts with the same shingles count as one.
    """
    known = settled(keyed(docs)).withColumn("row", F.monotonically_increasing_id())
    texts = settled(known.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("some_id"),
        F.any_value("keys").alias("keys")))
    linked = link_similar(docs, texts)
    rooted = settled(texts.join(linked.withColumnRenamed("a", "node"), "node", "left").select(
        "digest", F.coalesce("b", "node").alias("root")))
    placed = settled(join_spread(known.drop("keys"), rooted, ["digest"], "left").select(
        "doc_id", "text_sha256", "row", F.coalesce("root", -1 - F.col("row")).alias("root")))
    groups = settled(placed.groupBy("root").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count("*").alias("group_size")))
    return join_spread(placed, groups, ["root"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies and the one that stays."""
    return find_near_copies(read_table(spark, tables_dir, "documents")).drop("text_sha256")
