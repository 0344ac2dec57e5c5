"""Building blocks that keep work spread out: settled tables, joins that
survive hot keys, running totals and keyed permutations."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.llm import files
from tabloom.session import shared_dir, work_path

HOT_SHARE = 1000
SMALL_BYTES = 4 << 20
WALK_STEPS = 64


def settled(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that later steps
    neither repeat the work nor depend on any one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def loop_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table and reads it again, for what a loop passes on.

    Spark estimates the size of a settled table from the plan behind it, so in a loop
    with joins the estimates multiply until planning takes longer than the work.
    Files have a known size.  They are gone after the ``with`` block; settle what has to last.
    """
    folder = work_path(spark, "loops", fresh=True)
    numbers = count()

    def rewritten(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield rewritten
    finally:
        files.remove_made(folder)


def from_small_files(rows: DataFrame) -> bool:
    """Whether the rows come from files of a few megabytes, which one task can hold."""
    size = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= SMALL_BYTES and bool(rows.inputFiles())


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str],
                how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table`` (one row per key) although few keys may hold most rows.

    A key is hot when it holds more than a thousandth of the rows.  There can be
    at most 1,000 such keys, so their part of ``table`` is broadcast and their
    rows never meet in one task; all other keys take an ordinary join.  Null
    keys match nothing.  ``how`` is ``inner`` or ``left``.  Rows from small files need
    none of this and are joined at once.
    """
    if from_small_files(rows):
        return rows.join(table, keys, how)
    counts = rows.groupBy(*keys).count()
    limit = max(1, rows.count() // HOT_SHARE)
    hot = settled(counts.where(F.col("count") > limit).select(*keys).join(table, keys, "inner")
                  .withColumn("_hot", F.lit(True)))
    marked = rows.join(F.broadcast(hot.select(*keys, "_hot")), keys, "left")
    others = marked.where(F.col("_hot").isNull()).drop("_hot").join(table, keys, how)
    return (rows.join(F.broadcast(hot.drop("_hot")), keys, "inner")
            .unionByName(others))


def running_total(rows: DataFrame, value: str, order: str, name: str,
                  within: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows (of the same ``within``).

    Rows are ordered by a hash of ``order`` and then ``order`` itself.  They fall
    into about sqrt(n) buckets of about sqrt(n) rows, so neither the windows over
    a bucket nor the one over the bucket totals grow into one large task.
    ``order`` should be unique and ``within`` not null.
    """
    buckets = max(1, math.isqrt(rows.count()))
    keys = [*([within] if within else []), "_bucket"]
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    earlier = (Window.partitionBy(*([within] if within else [])).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (dealt.groupBy(*keys).agg(F.sum(value).alias("_sum"))
               .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .drop("_sum"))
    before = (Window.partitionBy(*keys).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_before", F.coalesce(F.sum(value).over(before), F.lit(0)))
            .join(offsets, keys)
            .withColumn(name, (F.col("_before") + F.col("_offset")).cast("bigint"))
            .drop("_before", "_offset", "_bucket"))


def _feistel(index: Column, rows: Column, columns: Column, key: Column, rounds: int) -> Column:
    left, right = F.floor(index / columns).cast("bigint"), F.pmod(index, columns)
    for i in range(rounds):
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(key, F.lit(i), left), columns), columns)
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(key, F.lit(i), right), rows), rows)
    return left * columns + right


def permuted(index: Column, size: Column, key: Column, rounds: int = 4) -> Column:
    """Where a keyed pseudorandom permutation of 0..size-1 sends ``index``.

    A Feistel network permutes a grid of rows x columns that is barely larger
    than ``size``; an index that leaves the range walks on along its cycle until
    it is back.  Fewer than sqrt(size) cells lie outside, so 64 steps are all
    there can be for sizes up to 4,096, and beyond that a longer walk has a
    chance below 64**-64.
    """
    rows = F.ceil(F.sqrt(size.cast("double"))).cast("bigint")
    columns = F.ceil(size / rows).cast("bigint")

    def step(x: Column) -> Column:
        return _feistel(x, rows, columns, key, rounds)

    first = step(index)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), first,
                       lambda x, _: F.when(x < size, x).otherwise(step(x)))
    return F.when(first < size, first).otherwise(walk)


def matching(docs: DataFrame, kept: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, all columns, whose ``key`` (null included) is among ``kept``."""
    wanted = kept.select(F.col(key).alias("_kept"))
    return docs.join(wanted, docs[key].eqNullSafe(wanted["_kept"]), "left_semi")


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
