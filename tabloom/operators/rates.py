"""Rates of a 0/1 outcome per value of one or many columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.reshape import melt_as_text


def rate_by_values(df: DataFrame, columns: Sequence[str], outcome_col: str,
                   rows_name: str = "rows", hits_name: str = "hits",
                   rate_name: str = "rate") -> DataFrame:
    """(column_name, value, rows, hits, rate) for each value of each column.

    Values are compared as text; null is its own group.  Partial aggregation
    folds hot values map-side, so skewed values cost no more than others.
    """
    long = melt_as_text(df, columns, keep=[outcome_col])
    agg = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias(rows_name),
        F.coalesce(F.sum(outcome_col), F.lit(0)).cast("long").alias(hits_name))
    return agg.withColumn(rate_name, F.try_divide(F.col(hits_name).cast("double"),
                                                  F.col(rows_name)))
