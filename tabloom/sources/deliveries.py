"""Daily deliveries of impressions, added to a staged table that holds each impression once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.hours import is_valid_hour
from tabloom.operators.models import path_exists

DAY = "serving_day"


def day_number(hour: str = "hour") -> Column:
    """``yyMMdd`` of a valid serving hour as a number, else 0."""
    return F.when(is_valid_hour(hour), F.floor(F.col(hour) / 100)).otherwise(0).cast("int")


def _stored(like: DataFrame, path: str) -> DataFrame:
    spark, schema = like.sparkSession, like.schema
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def add_delivery(delivery: DataFrame, path: str, day: int) -> tuple[int, int, int, int]:
    """Add the impressions that the table at ``path`` lacks, and count.

    Returns the rows delivered, the ids added, those of them served before ``day``, and
    the ids that the table holds afterwards.  The table is divided by serving day.  Copies of
    an impression have the same hour, so only the days that occur in the delivery are searched,
    and files are only added, never rewritten.  A load that failed halfway can be repeated.
    """
    rows = delivery.withColumn(DAY, day_number())
    found = {r[DAY]: r["count"] for r in rows.groupBy(DAY).count().collect()}

    def per_day() -> dict[int, int]:
        return {r[DAY]: r["count"] for r in _stored(rows, path).groupBy(DAY).count().collect()}

    before = per_day()
    known = _stored(rows, path).where(F.col(DAY).isin(*found)).select(DAY, "id")
    (rows.dropDuplicates(["id"]).join(known, [DAY, "id"], "left_anti").select(*rows.columns)
     .repartition(DAY, F.pmod(F.xxhash64("id"), F.lit(_files_a_day(max(found.values(), default=0)))))
     .write.mode("append").partitionBy(DAY).parquet(path))
    after = per_day()
    added = {d: n - before.get(d, 0) for d, n in after.items()}
    return (sum(found.values()), sum(added.values()), sum(n for d, n in added.items() if d < day),
            sum(after.values()))


def _files_a_day(rows: int, rows_per_file: int = 1_000_000) -> int:
    """How many files a day gets; the task that writes one sorts its rows in memory."""
    return max(1, -(-rows // rows_per_file))
