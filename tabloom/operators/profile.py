"""Column profiles: distinct counts, feature choice and data-quality counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tabloom.operators.split import key_hash


def profile_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, 'string' | 'int') for every string and 32-bit int column, in order."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            out.append((f.name, "string"))
        elif isinstance(f.dataType, IntegerType):
            out.append((f.name, "int"))
    return out


def _long_table(values: DataFrame, columns: list[tuple[str, str]], value_name: str) -> DataFrame:
    kinds = F.create_map(*[x for name, kind in columns for x in (F.lit(name), F.lit(kind))])
    positions = F.create_map(*[x for i, (name, _) in enumerate(columns)
                               for x in (F.lit(name), F.lit(i))])
    long = values.unpivot([], [name for name, _ in columns], "column_name", value_name)
    return long.select("column_name", kinds[F.col("column_name")].alias("column_type"),
                       F.col(value_name).cast("long").alias(value_name),
                       positions[F.col("column_name")].alias("position"))


def distinct_profile(df: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Exact distinct non-null count per column.

    Values are counted as rows of column number and text, so a task that meets
    many of them holds each value alone and not a row as wide as the table.

    Output: column_name, column_type, distinct_count, position (schema order).
    """
    columns = columns or profile_columns(df)
    numbers = [str(i) for i in range(len(columns))]
    texts = df.select(*[F.col(name).cast("string").alias(i) for i, (name, _) in zip(numbers, columns)])
    values = texts.unpivot([], numbers, "number", "value").where("value is not null").distinct()
    counts = values.agg(*[F.count_if(F.col("number") == i).alias(name)
                          for i, (name, _) in zip(numbers, columns)])
    return _long_table(counts, columns, "distinct_count")


def approx_distinct_profile(df: DataFrame, columns: list[tuple[str, str]] | None = None,
                            lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates per column: one scan, no shuffle of values.

    Uses DataSketches HLL sketches (2^lg_k buckets, about 0.8% relative error
    at lg_k=14).  Each task keeps one compact binary sketch per column and the
    sketches merge, so the cost is one pass whatever the cardinality.
    """
    columns = columns or profile_columns(df)
    counts = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(name), lg_k)).alias(name)
                      for name, _ in columns])
    return _long_table(counts, columns, "approx_distinct")


def low_cardinality(profile: DataFrame, max_distinct: int = 70,
                    exclude: Sequence[str] = ()) -> DataFrame:
    """Columns with at most ``max_distinct`` values, in feature-vector order.

    Slots run strings first, then ints; within each kind by ascending count,
    ties by schema position.  The profile has one row per column, so the
    ordering window is tiny.
    """
    kept = profile.where((F.col("distinct_count") <= max_distinct)
                         & ~F.col("column_name").isin(list(exclude)))
    kind_rank = F.when(F.col("column_type") == "string", 0).otherwise(1)
    w = Window.orderBy(kind_rank, "distinct_count", "position")
    return kept.select("column_name", "column_type", "distinct_count",
                       (F.row_number().over(w) - 1).cast("int").alias("slot"))


def quality_counts(df: DataFrame, hour_col: str, valid_hour, long_limit: int = 100) -> DataFrame:
    """Null, over-long, malformed-hour, row and repeated-row counts.

    Only two 64-bit hashes of each row are shuffled, to find the repeated ones.
    """
    cols = df.columns
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    distinct = df.select(key_hash(1, *cols).alias("a"), key_hash(2, *cols).alias("b")).distinct().agg(
        F.count("*").alias("distinct_rows"))
    aggs = [F.count("*").alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in cols]
    aggs += [F.count_if(F.length(c) > long_limit).alias(f"long:{c}") for c in strings]
    aggs.append(F.count_if(F.col(hour_col).isNotNull() & ~valid_hour(hour_col))
                .alias(f"malformed_hour:{hour_col}"))
    totals = df.agg(*aggs).crossJoin(distinct).withColumn(
        "repeated_rows", F.col("rows") - F.col("distinct_rows"))
    names = [c for c in totals.columns if c != "distinct_rows"]
    long = totals.select(*[F.col(f"`{c}`").cast("long").alias(c) for c in names]).unpivot(
        [], names, "key", "count")
    parts = F.split(F.col("key"), ":", 2)
    return long.select(parts[0].alias("check"),
                       F.when(F.size(parts) > 1, parts[1]).alias("column_name"),
                       F.col("count"))
