"""Safe intake of streamed sensor lines: what can't be read is set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabloom.sources.schemas import ENGINE_LINE_SCHEMA, ENGINE_SCHEMA
from tabloom.streaming.io import line_stream, routed_tables

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def checked(lines: DataFrame) -> DataFrame:
    """``line``, ``reason`` and the 26 fields of each line (``value``).

    The reason is ``field_count`` for a line without exactly 28 fields, of which the last two
    should be empty, else ``bad_number`` where a field isn't empty nor a number of its
    column's type, and null for readings.  Empty fields are null, and so are all
    fields of a malformed line.
    """
    parts = F.split("value", " ")

    def read(i: int, field) -> tuple[Column, Column]:
        text = F.get(parts, F.lit(i))
        number = F.when(text.rlike(WHOLE if isinstance(field.dataType, IntegralType) else DECIMAL),
                        text.try_cast(field.dataType))
        return number, (text != "") & number.isNull()

    numbers, bad = zip(*(read(i, f) for i, f in enumerate(ENGINE_SCHEMA.fields)))
    wrong = F.greatest(*bad)
    reason = F.when(F.size(parts) != len(ENGINE_LINE_SCHEMA), "field_count").when(wrong, "bad_number")
    told = lines.select(F.col("value").alias("line"), reason.alias("reason"),
                        *[n.alias(f.name) for n, f in zip(numbers, ENGINE_SCHEMA.fields)])
    return told.select("line", "reason", *[
        F.when(F.col("reason").isNull(), F.col(f.name)).alias(f.name) for f in ENGINE_SCHEMA.fields])


def take_in(spark: SparkSession, feed_dir: str, out_path: str, checkpoint: str,
            max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Readings, and the quarantine: malformed lines, whole, with their ``reason``.

    Both tables lie below ``out_path``.  After a stop and restart no line is lost or repeated.
    """
    stream = checked(line_stream(spark, feed_dir, max_files_per_trigger))
    names = [f.name for f in ENGINE_SCHEMA.fields]
    readings, quarantine = routed_tables(stream, {
        f"{out_path}/readings": ("reason IS NULL", names),
        f"{out_path}/quarantine": ("reason IS NOT NULL", ["line", "reason"])}, checkpoint, "feed_intake")
    return readings, quarantine


def intake_report(readings: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row per line: the reason for its quarantine, or the key and wear sensors of a reading."""
    shown = ["id", "cycle", "s9", "s11", "s14", "s15"]
    return quarantine.select("reason").unionByName(readings.select(*shown), allowMissingColumns=True)
