"""Global order statistics without a single-partition window.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves a whole table into
one task.  The helpers here split the ordered domain into buckets by
approximate quantiles, total each bucket (a table of at most ``buckets`` rows
per group), and finish with a window inside each bucket.  Results are exact;
the quantiles only decide how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
# A window task holds at most about this many rows of an ordered table.
ROWS_PER_BUCKET = 1_000_000


def _probabilities(buckets: int) -> list[float]:
    return [i / buckets for i in range(1, buckets)]


def _search(value: Column, bounds: list, lo: int, hi: int) -> Column:
    """Binary search as nested CASE: the number of bounds strictly below ``value``.

    Plain comparisons keep the bucket inside whole-stage code generation:
    about log2(buckets) comparisons per row.
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(F.lit(bounds[mid - 1]) < value, _search(value, bounds, mid, hi)).otherwise(
        _search(value, bounds, lo, mid - 1))


def _bucket_of(value: Column, bounds: list) -> Column:
    """Order-preserving bucket of ``value``: how many bounds lie strictly below it."""
    return _search(value, bounds, 0, len(bounds))


def _thin(bounds: list, rows: int, rows_per_bucket: int) -> list:
    """Keep about one bucket per ``rows_per_bucket`` rows."""
    values = sorted(set(bounds or []))
    wanted = max(1, -(-rows // rows_per_bucket))
    if wanted >= len(values) + 1:
        return values
    step = (len(values) + 1) / wanted
    return sorted({values[int(round(step * i)) - 1] for i in range(1, wanted)})


def bucket_bounds(df: DataFrame, order_col: str, group_col: str | None = None,
                  buckets: int = DEFAULT_BUCKETS,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> dict:
    """Approximate quantile bounds of ``order_col``, per group if given.

    About one bucket per ``rows_per_bucket`` rows, at most ``buckets``; the
    row count comes from the same aggregate as the quantiles.  The result has
    at most ``buckets - 1`` values per group, so it is safe to bring to the
    driver and ship back as literals.
    """
    probs = F.array(*[F.lit(p) for p in _probabilities(buckets)])
    aggs = [F.percentile_approx(F.col(order_col), probs, 10000).alias("bounds"),
            F.count(F.lit(1)).alias("rows")]
    if group_col is None:
        row = df.agg(*aggs).first()
        return {None: _thin(row["bounds"], row["rows"], rows_per_bucket)}
    rows = df.groupBy(group_col).agg(*aggs).collect()
    return {r[group_col]: _thin(r["bounds"], r["rows"], rows_per_bucket) for r in rows}


def add_bucket(df: DataFrame, order_col: str, group_col: str | None = None,
               buckets: int = DEFAULT_BUCKETS, bucket_col: str = "_bucket",
               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Tag each row with an order-preserving bucket number of ``order_col``."""
    bounds = bucket_bounds(df, order_col, group_col, buckets, rows_per_bucket)
    value = F.col(order_col)
    if group_col is None:
        return df.withColumn(bucket_col, _bucket_of(value, bounds.get(None, [])))
    bucket = None
    for key, values in bounds.items():
        cond = F.col(group_col).isNull() if key is None else F.col(group_col) == F.lit(key)
        branch = _bucket_of(value, values)
        bucket = F.when(cond, branch) if bucket is None else bucket.when(cond, branch)
    return df.withColumn(bucket_col, F.coalesce(bucket, F.lit(0)) if bucket is not None
                         else F.lit(0))


def prefix_sums(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                group_col: str | None = None, buckets: int = DEFAULT_BUCKETS,
                suffix: str = "_before", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows ordered before this one.

    Rows are ordered by ``order_cols`` within ``group_col``; the full order key
    must be distinct within a group (aggregate repeated keys first).  The first
    order column decides the buckets, so it must be numeric.
    """
    order_cols = list(order_cols)
    groups = [group_col] if group_col else []
    tagged = add_bucket(df, order_cols[0], group_col, buckets,
                        rows_per_bucket=rows_per_bucket)
    totals = tagged.groupBy(*groups, "_bucket").agg(
        *[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    # At most groups x buckets rows: a bounded table, safe to window and broadcast.
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_total_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}")
          for c in sum_cols])
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    within = tagged.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_within_{c}")
               for c in sum_cols])
    joined = within.join(F.broadcast(offsets), [*groups, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_offset_{c}") + F.col(f"_within_{c}")).alias(f"{c}{suffix}")
          for c in sum_cols])


def dense_ordinal(df: DataFrame, key_col: str, ordinal_col: str = "ordinal",
                  buckets: int = DEFAULT_BUCKETS,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rank the distinct non-null values of ``key_col`` ascending from 1.

    Exact and independent of partitioning, file splits and file order; the
    values need not be consecutive.
    """
    keys = (df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
            .withColumn("_one", F.lit(1).cast("long")))
    ranked = prefix_sums(keys, [key_col], ["_one"], buckets=buckets,
                         rows_per_bucket=rows_per_bucket)
    return ranked.select(key_col, (F.col("_one_before") + 1).alias(ordinal_col))


def rank_within(df: DataFrame, group_col: str, order: Sequence[Column],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Exact 1-based rank of each row within ``group_col`` by the ``order``
    sort expressions (any types, strings included); the order must be total.

    Rows are range-partitioned and sorted on (group, order), so each
    partition holds contiguous runs of each group, and a row's place inside
    its partition comes from its position there.  That numbering is written
    once with ``checkpoint()`` so every later use sees the same one; the
    offset of each (group, partition) run is a running count over a table
    with one row per run.  No task holds more than one range partition, even
    when a group has billions of rows.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group_col), *order]
    tagged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint())
    runs = tagged.groupBy(group_col, "_pid").agg(F.min("_seq").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = runs.select(group_col, "_pid", "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = tagged.join(offsets, [group_col, "_pid"], "inner")
    return ranked.select(
        *df.columns,
        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).alias(rank_col))
