"""Category encodings: frequency codes and alphabetical codes.

The code tables are computed as distributed aggregates.  The matching MLlib
stage is ``StringIndexer`` (``frequencyDesc`` or ``alphabetAsc``), which the
model pipelines use; both order equal frequencies by the value's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.ordinal import ROWS_PER_BUCKET, rank_within
from tabloom.operators.reshape import melt_as_text

CODE_SUFFIX = "_code"


def value_codes(df: DataFrame, columns: Sequence[str], order: str = "frequency",
                values_per_column: int | None = None) -> DataFrame:
    """(column_name, value, frequency, code) for every non-null value.

    ``order='frequency'``: most frequent value first, ties by text ascending.
    ``order='alphabetical'``: text ascending.  Text compares byte for byte.
    When the caller knows each column has at most ``values_per_column``
    values (a feature rule, say) and that bound is small, one window per
    column ranks them; otherwise ranks come from a range-partitioned sort, so
    a column with very many distinct values is ranked across many tasks.
    """
    long = melt_as_text(df, columns).where(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    if order == "frequency":
        rank_order = [F.desc("frequency"), F.asc("value")]
    elif order == "alphabetical":
        rank_order = [F.asc("value")]
    else:
        raise ValueError(f"unknown order {order!r}")
    if values_per_column is not None and values_per_column <= ROWS_PER_BUCKET:
        w = Window.partitionBy("column_name").orderBy(*rank_order)
        ranked = freq.withColumn("_rank", F.row_number().over(w))
    else:
        ranked = rank_within(freq, "column_name", rank_order, "_rank")
    return ranked.select("column_name", "value", "frequency",
                         (F.col("_rank") - 1).cast("int").alias("code"))


def code_columns(columns: Sequence[str]) -> list[str]:
    return [f"{c}{CODE_SUFFIX}" for c in columns]


def frequency_indexer(columns: Sequence[str], order: str = "frequencyDesc") -> StringIndexer:
    """One indexer for all columns; nulls and unseen values share code k."""
    return StringIndexer(inputCols=list(columns), outputCols=code_columns(columns),
                         stringOrderType=order, handleInvalid="keep")
