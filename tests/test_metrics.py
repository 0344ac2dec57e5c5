import itertools
import random

import pytest
from tabloom.operators.ordinal import dense_ordinal, prefix_sums


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    hits = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return hits / (len(pos) * len(neg))


def test_prefix_sums_and_ordinal_ignore_partitioning(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(10 ** 9), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for parts in (1, 7):
        ranked = {r.k: r.ordinal for r in dense_ordinal(df.repartition(parts), "k", buckets=16,
                                                         rows_per_bucket=100).collect()}
        assert ranked == {k: i + 1 for i, k in enumerate(sorted(keys))}
    sums = prefix_sums(df.withColumn("one", df.k * 0 + 1), ["k"], ["one"], buckets=8,
                       rows_per_bucket=300).collect()
    assert sorted(r.one_before for r in sums) == list(range(3000))


def test_rank_within_groups_across_partitions(spark):
    from pyspark.sql import functions as F
    from tabloom.operators.ordinal import rank_within
    rnd = random.Random(12)
    rows = [(g, rnd.randint(1, 5), f"v{rnd.randint(0, 10 ** 6):07d}") for g in "abc" for _ in range(700)]
    rows = list({(g, f, v): None for g, f, v in rows})
    df = spark.createDataFrame(rows, "g string, f int, v string")
    got = rank_within(df, "g", [F.desc("f"), F.asc("v")], "r", partitions=9).collect()
    for g in "abc":
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        want = {r: i + 1 for i, r in enumerate(mine)}
        assert {(r.g, r.f, r.v): r.r for r in got if r.g == g} == want


def test_balanced_folds_fill_every_fold(spark):
    from tabloom.operators.models import balanced_folds
    for n in (3, 4, 20):
        df = spark.createDataFrame([(k * 1000 + 7, c) for k in range(n) for c in range(3)],
                                   "id long, cycle int")
        folds = {r.id: r.fold for r in balanced_folds(df, "id", 3).collect()}
        assert len(folds) == n
        sizes = [list(folds.values()).count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
        again = {r.id: r.fold for r in balanced_folds(df.repartition(5), "id", 3).collect()}
        assert again == folds
