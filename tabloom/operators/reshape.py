"""Long-format reshaping: many columns into (column_name, value) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt_as_text(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                 name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per (input row, column) with the value as text; nulls stay null.

    Integers become their decimal text, so codes and groups follow the text
    form of each value.
    """
    staged = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in columns])
    return staged.unpivot(list(keep) or [], list(columns), name_col, value_col)
