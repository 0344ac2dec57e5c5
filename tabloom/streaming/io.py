"""Stream sources and sinks.

Sources read a directory of arriving files with a declared schema (file
streams cannot infer).  Sinks are checkpointed, so a stop and restart neither
loses nor repeats a file:

* ``append_table``: Parquet files of append-only results, exposed as a named
  temporary view that can be queried while the stream runs.
* ``routed_tables``: rows dealt to several such tables by conditions.
* ``snapshots``: all of a small aggregate after each micro-batch; ``newest`` reads the last.
* ``changelog``: the changed rows of keyed aggregates in update mode; ``latest``
  folds the log into the current value per key.

All write each micro-batch to its own ``batch_id=N`` folder, which a replay
overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabloom.operators.models import path_exists
from tabloom.sources.schemas import ENGINE_LINE_SCHEMA, ENGINE_PAD_FIELDS, FEED_SCHEMA


def engine_line_stream(spark: SparkSession, directory: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Space-delimited engine lines (26 fields and two empty pad fields)."""
    reader = spark.readStream.schema(ENGINE_LINE_SCHEMA).option("sep", " ")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(directory).drop(*ENGINE_PAD_FIELDS)


def line_stream(spark: SparkSession, directory: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines as they are, in a column ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(directory)


def feed_stream(spark: SparkSession, directory: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered feed rows (engine reading, arrival time, source file) as Parquet files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def append_table(stream: DataFrame, path: str, checkpoint: str, name: str,
                 available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Append the stream to Parquet at ``path``, one folder per micro-batch.

    View ``name`` holds all finished batches, earlier runs included.  It is there
    from the start and grows with each batch, so it can be queried meanwhile.
    """
    spark, schema = stream.sparkSession, stream.schema

    def show() -> None:
        done = (spark.read.schema(schema).parquet(path).select(*schema.names)
                if path_exists(spark, path) else spark.createDataFrame([], schema))
        done.createOrReplaceTempView(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        show()

    show()
    writer = (stream.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait)


def routed_tables(stream: DataFrame, routes: dict[str, tuple[str, list[str]]], checkpoint: str,
                  name: str) -> list[DataFrame]:
    """Deal the rows of each micro-batch to Parquet tables, and return these.

    ``routes`` has the path of each table, the condition for its rows and its columns.
    """
    spark, empty = stream.sparkSession, stream.sparkSession.createDataFrame([], stream.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for path, (condition, columns) in routes.items():
            batch.where(condition).select(*columns).write.mode("overwrite").parquet(
                f"{path}/batch_id={batch_id}")
        batch.unpersist()

    _finish(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start(), wait=True)
    return [spark.read.schema(empty.select(*columns).schema).parquet(path).select(*columns)
            if path_exists(spark, path) else empty.select(*columns)
            for path, (_, columns) in routes.items()]


def snapshots(stream: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Write the whole of an aggregate after each micro-batch; for results that stay small."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return _finish(stream.writeStream.outputMode("complete").foreachBatch(write_batch)
                   .option("checkpointLocation", checkpoint).queryName(name)
                   .trigger(availableNow=True).start(), wait=True)


def newest(spark: SparkSession, path: str) -> DataFrame:
    """The last of the ``snapshots`` at ``path``."""
    log = spark.read.parquet(path)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).drop("batch_id")


def changelog(stream: DataFrame, path: str, checkpoint: str, name: str,
              available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated rows of an update-mode stream to ``path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _finish(writer.start(), wait)


def latest(spark: SparkSession, path: str, key_cols: Sequence[str]) -> DataFrame:
    """Current value per key of a changelog: the row from the newest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*key_cols, "batch_id")]
    newest = log.groupBy(*key_cols).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in values])
