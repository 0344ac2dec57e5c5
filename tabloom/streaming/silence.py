"""Engines that stop reporting, found from the arrivals of the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.streaming.io import feed_stream, newest, snapshots

HOURS = 3


def reporting_spells(feed: DataFrame, hours: int = HOURS) -> DataFrame:
    """``id``, ``since``, ``until`` and ``last_cycle`` of each time an engine reported without a silence.

    A late row can lengthen a spell or join two, so the order of rows doesn't matter.
    State is one entry per spell, however many readings it has.
    """
    # Arrivals exactly so many hours apart belong together.
    spell = F.session_window("arrived_at", f"{hours} hours 1 microsecond")
    return feed.groupBy("id", spell).agg(
        F.min("arrived_at").alias("since"), F.max("arrived_at").alias("until"),
        F.max("cycle").alias("last_cycle")).select("id", "since", "until", "last_cycle")


def silences(spells: DataFrame, hours: int = HOURS) -> DataFrame:
    """The gaps between the spells of an engine, and after its last one.

    The last gap counts once it is longer than ``hours`` at the latest arrival of the whole
    feed; ``resumed_at`` is then null.  ``last_cycle`` is the highest one up to the gap.
    """
    now = spells.agg(F.max("until").alias("now"))
    order = Window.partitionBy("id").orderBy("since")
    gaps = spells.select(
        "id", F.col("until").alias("silent_from"), F.lead("since").over(order).alias("resumed_at"),
        F.max("last_cycle").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_cycle"))
    return gaps.join(F.broadcast(now)).where(  # one row
        F.col("resumed_at").isNotNull()
        | (F.col("now") > F.col("silent_from") + F.make_dt_interval(hours=F.lit(hours)))).drop("now")


def silence_stream(spark: SparkSession, feed_dir: str, out_path: str, checkpoint: str,
                   hours: int = HOURS, max_files_per_trigger: int | None = None) -> DataFrame:
    """The silences after all files that are there now."""
    stream = reporting_spells(feed_stream(spark, feed_dir, max_files_per_trigger), hours)
    snapshots(stream, out_path, checkpoint, "engine_silence")
    return silences(newest(spark, out_path), hours)
