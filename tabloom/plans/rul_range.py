"""Ranges for the remaining life of engines, from the model's errors on engines it has not seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.lifecycle import last_cycle_rows, pair_by_rank
from tabloom.operators.models import balanced_folds
from tabloom.plans.engines import FEATURES, history, recent, truth
from tabloom.plans.rul_model import FOLDS, fit, training_rows

OUTSIDE = 0.1  # share of engines that should lie below the range, and above it
BANDS = 5


def _band(limits: list[float]) -> Column:
    return sum((F.when(F.col("prediction") > limit, 1).otherwise(0) for limit in limits), F.lit(0))


def with_range(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``lower`` and ``upper`` to ``rows``, which hold the features.

    A model learns from two thirds of the engines and predicts the others.  Its errors
    there, apart for low and high predictions as these differ in spread, are what
    to expect of any new engine.  With fewer than three engines no range can be given.
    """
    dealt = train.join(balanced_folds(train, "id", FOLDS), "id").persist()
    try:
        model = fit(dealt.where(F.col("fold") < FOLDS - 1).drop("fold"))
        unseen = model.transform(dealt.where(F.col("fold") == FOLDS - 1)).select("prediction", "RUL").persist()
        limits = unseen.approxQuantile("prediction", [i / BANDS for i in range(1, BANDS)], 0.001)
        error = F.col("RUL") - F.col("prediction")
        errors = unseen.groupBy(_band(limits).alias("band")).agg(
            F.percentile_approx(error, OUTSIDE).alias("low"),
            F.percentile_approx(error, 1 - OUTSIDE).alias("high")).collect()
        unseen.unpersist()
    finally:
        dealt.unpersist()
    spread = train.sparkSession.createDataFrame([tuple(r) for r in errors], "band int, low double, high double")
    lower = F.greatest(F.lit(0.0), F.col("prediction") + F.col("low"))
    return model.transform(rows).withColumn("band", _band(limits)).join(F.broadcast(spread), "band", "left").select(
        *rows.columns, lower.alias("lower"), F.greatest(lower, F.col("prediction") + F.col("high")).alias("upper"))


def rul_prediction_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each test engine's last cycle, the range that should hold its remaining life four times
    in five, and its true remaining life.  The range is null where a sensor value is missing."""
    recents = recent(spark, tables_dir).select(*["id", *FEATURES])
    complete = F.lit(True)
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull()
    last = last_cycle_rows(recents).where("id is not null").groupBy("id").agg(
        F.max("cycle").alias("last"), F.max(F.when(complete, F.struct(*FEATURES))).alias("reading"))
    ranges = with_range(training_rows(history(spark, tables_dir)),
                        last.where("reading is not null").select("id", "reading.*"))
    truths = pair_by_rank(recents.select("id"), truth(spark, tables_dir)).select("id", F.col("RUL").alias("truth"))
    return last.join(ranges.select("id", "lower", "upper"), "id", "left").join(truths, "id").select(
        "id", F.col("last").alias("cycle"), "lower", "upper", "truth")
