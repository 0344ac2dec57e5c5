"""Streaming jobs over the sensor feed: model scoring, re-delivery
de-duplication, per-engine latest state, hourly arrival counts and late
readings.  Each job reads a directory of arriving files and ends, after all
files are consumed, in a final table that equals the same computation in
batch over all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabloom.streaming.io import append_table, changelog, engine_line_stream, feed_stream, latest

SENSORS = ["s9", "s11", "s14", "s15"]


def all_known(columns: list[str]) -> Column:
    """True where none of the columns is null or NaN."""
    known = F.lit(True)
    for name in columns:
        known = known & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    return known


def start_scoring(spark: SparkSession, feed_dir: str, model_path: str, out_path: str,
                  checkpoint: str, name: str = "predicted_rul",
                  max_files_per_trigger: int | None = None, wait: bool = False) -> StreamingQuery:
    """Score engine lines as they arrive, with a saved pipeline (loaded once).

    Appends (id, cycle, prediction) to Parquet at ``out_path``; view ``name`` shows
    every finished batch while the stream runs.  Every delivered row is there; the
    prediction is null where a feature is missing.  With ``wait`` the stream ends
    with the files that are there now.
    """
    model = PipelineModel.load(model_path)
    stream = engine_line_stream(spark, feed_dir, max_files_per_trigger)
    scored = model.transform(stream).select("id", "cycle", F.when(
        all_known(model.stages[0].getInputCols()), F.col("prediction")).alias("prediction"))
    return append_table(scored, out_path, checkpoint, name, available_now=wait, wait=wait)


def score_stream(spark: SparkSession, feed_dir: str, model_path: str, out_path: str,
                 checkpoint: str, name: str = "predicted_rul",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The scores of all lines delivered so far, as ``start_scoring`` writes them."""
    start_scoring(spark, feed_dir, model_path, out_path, checkpoint, name,
                  max_files_per_trigger, wait=True)
    return spark.table(name)


def lookup_engine(spark: SparkSession, name: str = "predicted_rul", engine_id: int = 42) -> DataFrame:
    """The live predictions of one engine from the scored-stream table."""
    return spark.sql(f"SELECT cycle, prediction FROM {name} WHERE id = :engine",
                     args={"engine": engine_id})


def visible_scores(spark: SparkSession, name: str = "predicted_rul", engine_id: int = 42) -> DataFrame:
    """What the result table shows just now: rows, engines, and one engine's rows and
    lowest prediction.  It can be asked while the scoring stream runs."""
    own = F.col("id") == engine_id
    return spark.table(name).agg(
        F.count("*").alias("rows_visible"), F.count_distinct("id").alias("engines_visible"),
        F.count_if(own).alias("engine_rows"), F.min(F.when(own, F.col("prediction"))).alias("engine_lowest"))


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Per (id, cycle): earliest delivery (ties by file name) and delivery count."""
    first = F.min(F.struct("arrived_at", "source_file", *SENSORS)).alias("first")
    return stream.groupBy("id", "cycle").agg(first, F.count(F.lit(1)).alias("deliveries"))


def _dedup_columns(df: DataFrame) -> DataFrame:
    return df.select("id", "cycle", F.col("first.arrived_at").alias("first_arrived_at"),
                     F.col("first.source_file").alias("first_file"), "deliveries",
                     *[F.col(f"first.{s}").alias(s) for s in SENSORS])


def dedup_stream(spark: SparkSession, feed_dir: str, log_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each reading once, with its first delivery and how often it came."""
    agg = first_deliveries(feed_stream(spark, feed_dir, max_files_per_trigger))
    changelog(agg, log_path, checkpoint, "feed_dedup")
    return _dedup_columns(latest(spark, log_path, ["id", "cycle"]))


def dedup_batch(df: DataFrame) -> DataFrame:
    return _dedup_columns(first_deliveries(df))


def hourly_cells(stream: DataFrame) -> DataFrame:
    """Deliveries per (hour window, id, cycle): the stream keeps one small
    state entry per cell, spread over all keys, and the per-window totals are
    rolled up when read."""
    w = F.window("arrived_at", "1 hour")
    return stream.groupBy(w.alias("w"), "id", "cycle").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "id", "cycle", "n")


def hourly_rollup(cells: DataFrame) -> DataFrame:
    return cells.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("readings"),
        F.count_distinct("id").alias("engines"))


def arrivals_by_hour_stream(spark: SparkSession, feed_dir: str, log_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            watermark: str | None = None) -> DataFrame:
    """Rows, readings and engines per one-hour arrival window.

    With ``watermark`` (for example "2 hours"), state of windows that closed
    longer ago than the delay is dropped, which bounds the state of a
    long-running stream; files arrive in arrival order, so a delay longer
    than the span of one file loses nothing.  Without it every window stays
    open and counts stay exact for any delivery order.
    """
    stream = feed_stream(spark, feed_dir, max_files_per_trigger)
    if watermark:
        stream = stream.withWatermark("arrived_at", watermark)
    cells = hourly_cells(stream)
    changelog(cells, log_path, checkpoint, "feed_arrivals_by_hour")
    return hourly_rollup(latest(spark, log_path, ["window_start", "window_end", "id", "cycle"]))


def engine_cells(feed: DataFrame) -> DataFrame:
    """Deliveries per (id, cycle), the last arrival and the sensors: one small state
    entry per reading, however long an engine lives."""
    return feed.groupBy("id", "cycle").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("arrived_at"),
        F.max(F.struct(*SENSORS)).alias("sensors"))


def engine_rollup(cells: DataFrame) -> DataFrame:
    """Per engine: highest cycle, readings, distinct cycles, last arrival and the
    sensors of the highest cycle.  Late rows cannot roll an engine back."""
    per = cells.groupBy("id").agg(
        F.max("cycle").alias("last_cycle"), F.sum("n").alias("readings"),
        F.count("cycle").alias("distinct_cycles"), F.max("arrived_at").alias("last_arrived_at"),
        F.max_by("sensors", "cycle").alias("_s"))
    return per.select("id", "last_cycle", "readings", "distinct_cycles", "last_arrived_at",
                      *[F.col(f"_s.{s}").alias(s) for s in SENSORS])


def latest_state_stream(spark: SparkSession, feed_dir: str, log_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest state of each engine."""
    cells = engine_cells(feed_stream(spark, feed_dir, max_files_per_trigger))
    changelog(cells, log_path, checkpoint, "engine_latest_state")
    return engine_rollup(latest(spark, log_path, ["id", "cycle"]))


def latest_state_batch(df: DataFrame) -> DataFrame:
    return engine_rollup(engine_cells(df))


# Arrival instants cross into pandas as epoch microseconds, so that no
# session time zone (or daylight-saving fold) can reorder them.
LATE_SCHEMA = "id long, cycle int, arrived_us long, source_file string, ahead_cycle int"
LATE_STATE = "times array<long>, maxima array<int>"


def _late_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Flag rows whose engine already delivered a higher cycle strictly earlier.

    State is the engine's running maximum cycle as a step function of arrival
    time (only the points where it rises), so it stays as small as the
    engine's life.
    """
    if state.exists:
        times, maxima = state.get
        times = np.asarray(times, dtype="int64")
        maxima = np.asarray(maxima, dtype="int64")
    else:
        times = np.empty(0, dtype="int64")
        maxima = np.empty(0, dtype="int64")
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    t = pdf["arrived_us"].astype("int64").to_numpy()
    c = pdf["cycle"].astype("int64").to_numpy()
    # All points known so far (state and batch), as a per-instant maximum.
    all_t = np.concatenate([times, t])
    all_c = np.concatenate([maxima, c])
    order = np.argsort(all_t, kind="stable")
    all_t, all_c = all_t[order], all_c[order]
    uniq, start = np.unique(all_t, return_index=True)
    per_instant = np.maximum.reduceat(all_c, start)
    running = np.maximum.accumulate(per_instant)
    # Highest cycle that arrived strictly before each row.
    pos = np.searchsorted(uniq, t, side="left") - 1
    ahead = np.where(pos >= 0, running[np.clip(pos, 0, None)], -1)
    late = ahead > c
    rises = np.concatenate([[True], running[1:] > running[:-1]])
    state.update((uniq[rises].tolist(), running[rises].astype("int32").tolist()))
    if late.any():
        out = pdf.loc[late, ["id", "cycle", "arrived_us", "source_file"]].copy()
        out["ahead_cycle"] = ahead[late].astype("int32")
        yield out


def late_readings_stream(spark: SparkSession, feed_dir: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every late delivered row with the cycle that was already ahead.

    Files are consumed in arrival order; within a micro-batch any order is
    handled, since lateness is decided on arrival times.
    """
    stream = feed_stream(spark, feed_dir, max_files_per_trigger).select(
        "id", "cycle", F.unix_micros("arrived_at").alias("arrived_us"), "source_file")
    late = stream.groupBy("id").applyInPandasWithState(
        _late_update, LATE_SCHEMA, LATE_STATE, "append", GroupStateTimeout.NoTimeout).select(
        "id", "cycle", F.timestamp_micros("arrived_us").alias("arrived_at"), "source_file",
        "ahead_cycle")
    append_table(late, out_path, checkpoint, "late_readings")
    return spark.table("late_readings")


def late_readings_batch(df: DataFrame) -> DataFrame:
    """Batch form: max cycle of the same engine over strictly earlier arrivals.

    Arrivals are first reduced to one maximum per (engine, instant), and the
    running maximum is a window over those per-engine points.
    """
    from pyspark.sql import Window
    points = df.groupBy("id", "arrived_at").agg(F.max("cycle").alias("_m"))
    earlier = Window.partitionBy("id").orderBy("arrived_at").rowsBetween(
        Window.unboundedPreceding, -1)
    ahead = points.select("id", "arrived_at", F.max("_m").over(earlier).alias("ahead_cycle"))
    joined = df.join(ahead, ["id", "arrived_at"])
    return joined.where(F.col("ahead_cycle") > F.col("cycle")).select(
        "id", "cycle", "arrived_at", "source_file", F.col("ahead_cycle").cast("int"))


def rul_stream_workflow(spark: SparkSession, feed_dir: str, model_path: str, out_path: str,
                        checkpoint: str, engine_id: int = 42,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming RUL job: load the saved model, score arriving files into
    the named result table, answer the one-engine lookup, and summarise."""
    result = score_stream(spark, feed_dir, model_path, out_path, checkpoint,
                          "predicted_rul", max_files_per_trigger)
    engine_rows = lookup_engine(spark, "predicted_rul", engine_id).agg(
        F.count(F.lit(1)).alias("rows_engine_42"))
    summary = result.agg(F.count(F.lit(1)).alias("rows_scored"),
                         F.count_distinct("id").alias("engines"))
    return summary.withColumn("_k", F.lit(1)).join(
        engine_rows.withColumn("_k", F.lit(1)), "_k").drop("_k")
