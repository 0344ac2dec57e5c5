"""Engines in service against those that have failed: drift of the readings,
survival, trends of the wear sensors and the order of service."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.operators.lifecycle import last_cycle_rows, max_cycle
from tabloom.operators.ordinal import prefix_sums, rank_within
from tabloom.plans.engines import FEATURE_SENSORS, FEATURES, history, recent
from tabloom.plans.rul_model import saved_rul_model
from tabloom.sources.tables import read_table
from tabloom.streaming.feed import all_known

READINGS = ["cycle", "setting1", "setting2", "setting3", *[f"s{i}" for i in range(1, 22)]]
TREND_CYCLES = 30


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_feed")


def drift(training: DataFrame, live: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How far the live values of each column lie from the training values.

    ``distance`` is the largest difference between the shares of values up to any
    number; ``outside_share`` is the share of live values beyond the training range.
    Nulls and NaN don't count.  Equal values are counted first, and the running
    counts come from buckets of neighbouring values, so no task sorts a column.
    """
    columns = columns or READINGS
    sides = [df.select(*[F.col(c).cast("double").alias(c) for c in columns])
             .unpivot([], columns, "column_name", "value").where("value is not null and not isnan(value)")
             .groupBy("column_name", "value").agg(F.count("*").alias(name))
             for df, name in ((training, "training"), (live, "live"))]
    none = F.lit(0).cast("bigint")
    values = sides[0].withColumn("live", none).unionByName(sides[1].withColumn("training", none)).groupBy(
        "column_name", "value").agg(F.sum("training").alias("training"), F.sum("live").alias("live")).checkpoint()
    ends = values.groupBy("column_name").agg(
        F.sum("training").alias("training_values"), F.sum("live").alias("live_values"),
        F.min(F.when(F.col("training") > 0, F.col("value"))).alias("low"),
        F.max(F.when(F.col("training") > 0, F.col("value"))).alias("high"))
    placed = prefix_sums(values, ["value"], ["training", "live"], group_col="column_name").join(
        F.broadcast(ends), "column_name")  # one row per column

    def share(side: str) -> Column:
        return F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_values"))

    outside = (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    found = placed.groupBy("column_name").agg(
        F.max(F.abs(share("training") - share("live"))).alias("distance"),
        F.sum(F.when(outside, F.col("live")).otherwise(0)).alias("outside"))
    names = training.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    both = (F.col("training_values") > 0) & (F.col("live_values") > 0)
    return names.join(ends, "column_name", "left").join(found, "column_name", "left").select(
        "column_name", F.coalesce("training_values", none).alias("training_values"),
        F.coalesce("live_values", none).alias("live_values"), F.when(both, F.col("distance")).alias("distance"),
        F.when(both, F.try_divide("outside", "live_values")).alias("outside_share"))


def sensor_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live readings against those that the remaining-life model learned from."""
    return drift(history(spark, tables_dir).where("id is not null"), feed(spark, tables_dir))


def survival(failed: DataFrame, running: list[DataFrame]) -> DataFrame:
    """The product-limit estimate of the share of engines that outlive each cycle.

    Engines of ``failed`` ended at their largest cycle; those of ``running`` were still
    at work at theirs, and count as at risk up to it.  An id stands for one engine in
    each table.  The windows go over one row per cycle number, not over engines.
    """
    ends = max_cycle(failed).select("max_cycle", F.lit(1).alias("failure"))
    for df in running:
        ends = ends.unionByName(max_cycle(df).select("max_cycle", F.lit(0).alias("failure")))
    cycles = ends.where("max_cycle is not null").groupBy(F.col("max_cycle").alias("cycle")).agg(
        F.sum("failure").alias("failures"), F.count("*").alias("engines"))
    later = Window.orderBy(F.desc("cycle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cycles.withColumn("at_risk", F.sum("engines").over(later)).where("failures > 0")
            .select("cycle", "failures", "at_risk",
                    F.product(1 - F.col("failures") / F.col("at_risk")).over(earlier).alias("survival")))


def engine_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival of the engines by cycle, from failed ones and those still running."""
    return survival(history(spark, tables_dir), [recent(spark, tables_dir), feed(spark, tables_dir)])


def trends(df: DataFrame, cycles: int = TREND_CYCLES) -> DataFrame:
    """Trailing means of the wear sensors, and how they differ from the means before.

    One row per ``source``, ``id`` and ``cycle``.  ``_mean`` covers the last ``cycles`` cycle
    numbers, this one included, and ``_change`` is what it has gained on the same mean
    over the ``cycles`` numbers before those.  Missing cycles stay missing; null and NaN are
    left out.  Windows hold the cycles of one engine.
    """
    per_cycle = df.groupBy("source", "id", "cycle").agg(*[
        agg(F.when(~F.isnan(s), F.col(s).cast("double"))).alias(f"{s}_{name}")
        for s in FEATURE_SENSORS for agg, name in ((F.sum, "sum"), (F.count, "n"))])
    life = Window.partitionBy("source", "id").orderBy("cycle")

    def mean(sensor: str, first: int, last: int) -> Column:
        frame = life.rangeBetween(first, last)
        return F.try_divide(F.sum(f"{sensor}_sum").over(frame), F.sum(f"{sensor}_n").over(frame))

    return per_cycle.select("source", "id", "cycle", *[
        column for s in FEATURE_SENSORS for now in [mean(s, 1 - cycles, 0)]
        for column in (now.alias(f"{s}_mean"),
                       (now - mean(s, 1 - 2 * cycles, -cycles)).alias(f"{s}_change"))])


def engine_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed wear sensors of training and test engines; repeated rows count once."""
    sides = [df.where("id is not null").distinct().select(F.lit(name).alias("source"), *["id", *FEATURES])
             for df, name in ((history(spark, tables_dir), "train"), (recent(spark, tables_dir), "test"))]
    return trends(sides[0].unionByName(sides[1]))


def service_list(readings: DataFrame, model: PipelineModel) -> DataFrame:
    """All engines by predicted remaining life at their last cycle, shortest first.

    Where readings of that cycle differ, the lowest prediction counts.  Engines whose
    reading lacks a feature come last.  Ranks are exact without one task that sorts all.
    """
    last = last_cycle_rows(readings.select("id", *FEATURES))
    scored = model.transform(last).groupBy("id").agg(
        F.max("cycle").alias("last_cycle"),
        F.min(F.when(all_known(FEATURES), F.col("prediction"))).alias("prediction"))
    ranked = rank_within(scored.withColumn("fleet", F.lit(0)), "fleet",
                         [F.asc_nulls_last("prediction"), F.asc("id")], "service_rank")
    return ranked.select(F.col("service_rank").cast("bigint"), "id", "last_cycle", "prediction")


def engine_service_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which engines in service need maintenance, by the saved model."""
    return service_list(feed(spark, tables_dir), PipelineModel.load(saved_rul_model(spark, tables_dir)))


def _drift_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, (SELECT COUNT(*) FROM t) AS training_values,
    (SELECT COUNT(*) FROM l) AS live_values,
    CASE WHEN (SELECT COUNT(*) FROM t) > 0 AND (SELECT COUNT(*) FROM l) > 0 THEN
        (SELECT MAX(ABS(a - b)) FROM (SELECT SUM(n) OVER w / (SELECT COUNT(*) FROM t) AS a,
            SUM(m) OVER w / (SELECT COUNT(*) FROM l) AS b FROM
            (SELECT v, SUM(n) AS n, SUM(m) AS m FROM
                (SELECT v, 1 AS n, 0 AS m FROM t UNION ALL SELECT v, 0, 1 FROM l) GROUP BY v)
            WINDOW w AS (ORDER BY v))) END AS distance,
    (SELECT AVG(CASE WHEN v < (SELECT MIN(v) FROM t) OR v > (SELECT MAX(v) FROM t) THEN 1.0 ELSE 0 END)
        FROM l WHERE (SELECT COUNT(*) FROM t) > 0) AS outside_share
FROM (SELECT 1)"""


SENSOR_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH
t AS (SELECT {c}::DOUBLE AS v FROM engine_history WHERE id IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)),
l AS (SELECT {c}::DOUBLE AS v FROM sensor_feed WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))
{_drift_sql(c)})""" for c in READINGS)

ENGINE_SURVIVAL_CURVE_SQL = """
WITH ends AS (
    SELECT MAX(cycle) AS cycle, 1 AS failure FROM engine_history WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT MAX(cycle), 0 FROM engine_recent WHERE id IS NOT NULL GROUP BY id
    UNION ALL SELECT MAX(cycle), 0 FROM sensor_feed WHERE id IS NOT NULL GROUP BY id),
steps AS (SELECT cycle, COUNT(*) AS failures, (SELECT COUNT(*) FROM ends e WHERE e.cycle >= f.cycle) AS at_risk
    FROM ends f WHERE failure = 1 GROUP BY cycle)
SELECT cycle, failures, at_risk,
    (SELECT PRODUCT(1 - s.failures / s.at_risk) FROM steps s WHERE s.cycle <= steps.cycle) AS survival
FROM steps"""


def _trend_sql(sensor: str) -> str:
    def mean(first: int, last: int) -> str:
        return (f"(SELECT AVG({sensor}::DOUBLE) FROM readings r WHERE r.source = k.source AND r.id = k.id "
                f"AND NOT isnan({sensor}) AND r.cycle BETWEEN k.cycle - {first} AND k.cycle - {last})")
    now = mean(TREND_CYCLES - 1, 0)
    return f"{now} AS {sensor}_mean, {now} - {mean(2 * TREND_CYCLES - 1, TREND_CYCLES)} AS {sensor}_change"


ENGINE_TREND_FEATURES_SQL = f"""
WITH readings AS (SELECT DISTINCT 'train' AS source, * FROM engine_history WHERE id IS NOT NULL
    UNION ALL SELECT DISTINCT 'test', * FROM engine_recent WHERE id IS NOT NULL)
SELECT source, id, cycle, {', '.join(map(_trend_sql, FEATURE_SENSORS))}
FROM (SELECT DISTINCT source, id, cycle FROM readings) k"""
