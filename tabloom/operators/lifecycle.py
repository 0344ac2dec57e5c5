"""Run-to-failure histories: life lengths, remaining-life labels, last cycles,
and pairing of engines with a keyless truth file by rank.

Per-engine maxima come from a grouped aggregate joined back on the engine
id, not from a window: the aggregate is partial on the map side, and the join
lets adaptive execution split a skewed engine or broadcast the per-engine
table when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.ordinal import dense_ordinal


def max_cycle(df: DataFrame, id_col: str = "id", cycle_col: str = "cycle",
              out: str = "max_cycle") -> DataFrame:
    """Largest cycle per non-null engine id."""
    return (df.where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.max(cycle_col).alias(out)))


def remaining_life(df: DataFrame, id_col: str = "id", cycle_col: str = "cycle",
                   label_col: str = "RUL") -> DataFrame:
    """Add ``label_col`` = engine's largest cycle - cycle; rows without an id drop out."""
    last = max_cycle(df, id_col, cycle_col, "_max_cycle")
    joined = df.where(F.col(id_col).isNotNull()).join(last, id_col, "inner")
    return joined.withColumn(label_col, (F.col("_max_cycle") - F.col(cycle_col)).cast("int")).drop(
        "_max_cycle").select(*df.columns, label_col)


def last_cycle_rows(df: DataFrame, id_col: str = "id", cycle_col: str = "cycle") -> DataFrame:
    """Every row at its engine's largest cycle; ties (repeats, re-measures) all kept."""
    last = max_cycle(df, id_col, cycle_col, "_max_cycle").withColumnRenamed(id_col, "_id")
    cond = (F.col(id_col) == F.col("_id")) & (F.col(cycle_col) == F.col("_max_cycle"))
    return df.join(last, cond, "left_semi")


class CountMismatch(ValueError):
    """Raised when engines and truth lines cannot be paired one to one."""


def pair_by_rank(engines: DataFrame, truth: DataFrame, id_col: str = "id",
                 line_col: str = "line") -> DataFrame:
    """Pair the n-th distinct engine id (ascending) with truth line n.

    Raises ``CountMismatch`` when the counts differ, before any row is
    returned.  Ranks are exact and independent of partitioning and file order.
    """
    ranked = dense_ordinal(engines, id_col, "_rank")
    n_engines = ranked.count()
    n_truth = truth.count()
    if n_engines != n_truth:
        raise CountMismatch(f"{n_engines} engines but {n_truth} truth lines")
    return ranked.join(truth, ranked["_rank"] == truth[line_col], "inner").drop("_rank")
