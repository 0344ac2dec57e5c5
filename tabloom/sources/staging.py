"""Staged Parquet tables: write (replacing earlier output) and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.sources.delimited import (parse_engine_lines, read_impressions, read_inferred,
                                       read_named)
from tabloom.sources.schemas import SPECIMEN_SCHEMA


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_impressions(spark: SparkSession, csv_path: str, staged_path: str) -> DataFrame:
    """Raw impression CSV (declared schema, no inference) to a staged Parquet table."""
    return stage(read_impressions(spark, csv_path), staged_path)


def ingest_subscribers(spark: SparkSession, csv_path: str, staged_path: str) -> DataFrame:
    """Subscriber CSV with inferred types to a staged Parquet table."""
    return stage(read_inferred(spark, csv_path), staged_path)


def ingest_specimens(spark: SparkSession, csv_path: str, staged_path: str) -> DataFrame:
    """Headerless measurement lines, named by the caller, to a staged Parquet table."""
    return stage(read_named(spark, csv_path, SPECIMEN_SCHEMA), staged_path)


def ingest_engine_readings(spark: SparkSession, train_path: str, test_path: str,
                           staged_dir: str) -> tuple[DataFrame, int]:
    """Parse training and test engine files, stage them and their quarantine.

    Returns (all good rows with a ``source`` column, quarantined line count).
    """
    from pyspark.sql import functions as F

    parts, bad = [], None
    for source, path in (("train", train_path), ("test", test_path)):
        rows, quarantine = parse_engine_lines(spark, path)
        parts.append(stage(rows, f"{staged_dir}/{source}").select(F.lit(source).alias("source"),
                                                                   "*"))
        q = quarantine.withColumn("source", F.lit(source))
        bad = q if bad is None else bad.unionByName(q)
    quarantined = stage(bad, f"{staged_dir}/quarantine").count()
    return parts[0].unionByName(parts[1]), quarantined
