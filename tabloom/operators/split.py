"""Seeded train/test splits that do not depend on layout.

``DataFrame.randomSplit`` draws per partition, so the rows it picks change
with the number of partitions and the file order.  These splits are pure
functions of the data and a seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.operators.ordinal import add_bucket

_HASH_RANGE = 10000


def key_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit seeded hash of the given columns that tells null from any value."""
    parts: list[Column] = [F.lit(seed)]
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.extend([col, col.isNull()])
    return F.xxhash64(*parts)


def side_by_key(key_cols: Sequence[str], test_fraction: float = 0.3, seed: int = 42,
                train: str = "train", test: str = "test") -> Column:
    """'test' for about ``test_fraction`` of the keys, else 'train'.

    All rows that share a key fall on the same side.
    """
    bucket = F.pmod(key_hash(seed, *key_cols), F.lit(_HASH_RANGE))
    return F.when(bucket < int(round(test_fraction * _HASH_RANGE)), F.lit(test)).otherwise(
        F.lit(train))


def split_by_key(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.3,
                 seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), each row placed by a seeded hash of its key."""
    side = side_by_key(key_cols, test_fraction, seed)
    return df.where(side == "train"), df.where(side == "test")


def keyed_sides(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.3,
                seed: int = 42, side_col: str = "side") -> DataFrame:
    """One row per distinct key with its side."""
    return (df.select(*key_cols).distinct()
            .withColumn(side_col, side_by_key(key_cols, test_fraction, seed)))


def _literal_row(row, schema) -> list[Column]:
    return [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]


def exact_split(df: DataFrame, test_fraction: float = 0.3, seed: int = 42,
                side_col: str = "side", buckets: int = 256,
                rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Label exactly ``ceil(test_fraction * n)`` rows 'test', the rest 'train'.

    Rows are shuffled by a seeded hash of the whole row, and the first
    ``ceil(test_fraction * n)`` in that order are the test rows.  Identical
    rows share a hash, so they are counted together: only the count of each
    distinct row is ever shuffled, and a hot repeated row cannot land in one
    task.  When the cut falls inside a group of identical rows, that group is
    rebuilt from one copy and a distributed range of the right lengths.
    """
    spark: SparkSession = df.sparkSession
    cols = df.columns
    keyed = df.select("*", key_hash(seed, *cols).alias("_h1"),
                      key_hash(seed + 1, *cols).alias("_h2"))
    # One row per distinct row, a fraction of the input's size: written once to
    # the shared checkpoint folder so the order statistics below reuse it
    # instead of recomputing the input, and a lost executor cannot force that.
    groups = keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    n = groups.agg(F.sum("_n")).first()[0] or 0
    k = int(math.ceil(test_fraction * n - 1e-9))
    is_test = F.lit(False)
    boundary = None
    if 0 < k < n:
        tagged = add_bucket(groups, "_h1", buckets=buckets, rows_per_bucket=rows_per_bucket)
        totals = sorted(tagged.groupBy("_bucket").agg(F.sum("_n").alias("_t")).collect())
        before = 0
        target_bucket = None
        for row in totals:
            if before + row["_t"] >= k:
                target_bucket = row["_bucket"]
                break
            before += row["_t"]
        inside = Window.partitionBy("_bucket").orderBy("_h1", "_h2").rowsBetween(
            Window.unboundedPreceding, -1)
        cut = (tagged.where(F.col("_bucket") == target_bucket)
               .withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)) + before)
               .where((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k))
               .first())
        h1, h2 = cut["_h1"], cut["_h2"]
        earlier = (F.col("_h1") < h1) | ((F.col("_h1") == h1) & (F.col("_h2") < h2))
        at_cut = (F.col("_h1") == h1) & (F.col("_h2") == h2)
        m = k - cut["_before"]
        if m == cut["_n"]:
            is_test = earlier | at_cut
        else:
            is_test = earlier
            boundary = (at_cut, m, cut["_n"] - m)
    elif n and k >= n:
        is_test = F.lit(True)
    side = F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias(side_col)
    if boundary is None:
        return keyed.select(*cols, side)
    at_cut, m, rest = boundary
    body = keyed.where(~at_cut).select(*cols, side)
    sample = keyed.where(at_cut).select(*cols).first()
    copy = _literal_row(sample, df.schema)
    test_copies = spark.range(m).select(*copy, F.lit("test").alias(side_col))
    train_copies = spark.range(rest).select(*copy, F.lit("train").alias(side_col))
    return body.unionByName(test_copies).unionByName(train_copies)
