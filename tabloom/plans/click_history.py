"""What was known about an impression's site, app and device before it was served.

Columns with too many values for category codes can still predict clicks through
the views and clicks that each value has gathered so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.hours import is_valid_hour
from tabloom.plans.clicks import LABEL, VALID_HOUR_SQL, impressions

TRACKED = ["site_id", "app_id", "device_id", "device_ip", "device_model"]


def past_counts(rows: DataFrame, column: str) -> DataFrame:
    """``column``, ``hour``, and the views and clicks of that value in all earlier hours.

    Rows are first reduced to one per value and hour, so the running sums of a
    value that holds a tenth of all impressions go over its hours only.
    """
    hourly = rows.where(F.col(column).isNotNull() & F.col("hour").isNotNull()).groupBy(column, "hour").agg(
        F.count("*").alias("views"), F.sum(LABEL).alias("clicks"))
    earlier = Window.partitionBy(column).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)

    def before(name: str) -> Column:
        return F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{column}_{name}")

    return hourly.select(column, "hour", before("views"), before("clicks"))


def with_click_history(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``id`` and, for each of ``columns``, the value's views and clicks in strictly earlier hours.

    Rows that repeat an id count once; they are kept whole until then, so that
    all columns share one shuffle.  Both numbers are null where the value is
    null or the hour isn't valid.  Joins are on value and hour, which spreads hot
    values, and small tables of counts are broadcast.
    """
    columns = columns or TRACKED
    served = F.struct(LABEL, F.when(is_valid_hour("hour"), F.col("hour")).alias("hour"), *columns)
    rows = df.select("id", served.alias("served")).repartition("id").groupBy("id").agg(
        F.any_value("served").alias("served")).select("id", "served.*")
    result = rows
    for column in columns:
        result = result.join(past_counts(rows, column), [column, "hour"], "left")
    return result.select("id", *[f"{c}_{name}" for c in columns for name in ("views", "clicks")])


def impression_click_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The past views and clicks of every impression's site, app and device."""
    return with_click_history(impressions(spark, tables_dir))


def _past(column: str) -> str:
    frame = (f"OVER (PARTITION BY {column}, valid ORDER BY hour "
             "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    return ", ".join(
        f"CASE WHEN valid AND {column} IS NOT NULL THEN COALESCE({total} {frame}, 0) END AS {column}_{name}"
        for name, total in (("views", "COUNT(*)"), ("clicks", f"SUM({LABEL})")))


IMPRESSION_CLICK_HISTORY_SQL = f"""
WITH served AS (SELECT id, any_value({LABEL}) AS {LABEL}, any_value(hour) AS hour,
    {', '.join(f'any_value({c}) AS {c}' for c in TRACKED)} FROM ad_impressions GROUP BY id),
checked AS (SELECT *, COALESCE({VALID_HOUR_SQL}, FALSE) AS valid FROM served)
SELECT id, {', '.join(map(_past, TRACKED))} FROM checked"""
