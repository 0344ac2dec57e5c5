"""Warn of subscribers who are likely to leave next month, while they can still be kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.plans.churn import CALENDAR, KEY, LABEL, subscribers
from tabloom.plans.churn_model import fit_tree, scored

REPORT_MONTH = (2026, 6)


def with_next_month(df: DataFrame, last: int) -> DataFrame:
    """Distinct snapshots up to month ``last`` (year * 12 + month), with ``leaves`` and ``left``.

    ``leaves`` is 1 for a customer with churn 1 in any snapshot of the month.  ``left`` is
    ``leaves`` of the following calendar month, null where the customer has no
    snapshot of it.
    """
    rows = df.distinct().withColumn("period", F.col("year") * 12 + F.col("month")).where(F.col("period") <= last)
    leaves = rows.groupBy(KEY, "period").agg(F.max(F.coalesce((F.col(LABEL) == 1).cast("int"), F.lit(0))).alias("leaves"))
    following = leaves.select(KEY, (F.col("period") - 1).alias("period"), F.col("leaves").alias("left"))
    return rows.join(leaves, [KEY, "period"]).join(following, [KEY, "period"], "left")


def warn(df: DataFrame, year: int, month: int) -> DataFrame:
    """The chance of leaving next month, for every customer of this month and the last.

    The tree learns from months whose next month was over before the last one
    began, so no score rests on what came after it.  Customers who leave within
    their month are neither learned from nor scored.  ``left`` tells what came of
    last month's warnings.  Of differing snapshots of one month, the least is scored.
    """
    now = year * 12 + month
    staying = with_next_month(df, now).where("leaves = 0").drop("leaves", LABEL, *CALENDAR).na.fill(
        0, [c for c in df.columns if c not in (KEY, LABEL, *CALENDAR)])
    known = staying.where((F.col("period") <= now - 2) & F.col("left").isNotNull())
    model = fit_tree(known.drop("period").withColumnRenamed("left", LABEL))
    features = [c for c in staying.columns if c not in (KEY, "period", "left")]
    asked = staying.where(F.col("period") >= now - 1).groupBy(KEY, "period").agg(
        F.min(F.struct(*features)).alias("row"), F.first("left").alias("left")).select(
        KEY, "period", "left", "row.*")
    return scored(model, asked).select(
        KEY, ((F.col("period") - 1) % 12 + 1).cast("int").alias("month"),
        F.col("p_churn").alias("probability"), F.col("left").cast("int").alias("left"))


def churn_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings of June 2026, and a check of those of May."""
    return warn(subscribers(spark, tables_dir), *REPORT_MONTH)
