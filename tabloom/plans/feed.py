"""Batch audits of the sensor feed's delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.sources.tables import read_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_feed")


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, repeats, engines and arrival span per delivered file.

    Rows are first grouped on their full value, so repeats collapse map-side
    and only one shuffle of distinct rows is needed.
    """
    df = feed(spark, tables_dir)
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct.groupBy("source_file").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id").alias("engines"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"))
    return per.select("source_file", F.col("rows").cast("long").alias("rows"), "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                      "engines", "first_arrived_at", "last_arrived_at")


FEED_FILE_AUDIT_SQL = """
SELECT source_file, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_feed d WHERE d.source_file = f.source_file)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_feed d WHERE d.source_file = f.source_file)) AS repeated_rows,
       count(DISTINCT id) AS engines, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM sensor_feed f GROUP BY source_file
"""
