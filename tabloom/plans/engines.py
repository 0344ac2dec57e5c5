"""Engine run-to-failure histories: labels, last cycles, truth pairing,
profiles and the naive mean-life baseline of the remaining-life job."""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.operators.lifecycle import last_cycle_rows, max_cycle, pair_by_rank, remaining_life
from tabloom.sources.tables import read_table

FEATURE_SENSORS = ["s9", "s11", "s14", "s15"]
FEATURES = ["cycle", *FEATURE_SENSORS]
FORMULA = "RUL ~ cycle + s9 + s11 + s14 + s15"
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "engine_history")


def recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "engine_recent")


def truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rul_truth")


def labelled(df: DataFrame) -> DataFrame:
    """id, cycle, the feature sensors and RUL for every row with an id."""
    return remaining_life(df.select("id", "cycle", *FEATURE_SENSORS))


def complete(df: DataFrame) -> DataFrame:
    """Rows with every model feature present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def engine_max_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = history(spark, tables_dir).where(F.col("id").isNotNull())
    return df.groupBy("id").agg(F.max("cycle").alias("max_cycle"),
                                F.count(F.lit(1)).alias("rows"))


def rul_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled(history(spark, tables_dir))


def engine_last_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = recent(spark, tables_dir).select("id", "cycle", *FEATURE_SENSORS)
    return last_cycle_rows(df)


def rul_truth_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    paired = pair_by_rank(recent(spark, tables_dir).select("id"), truth(spark, tables_dir))
    return paired.select("id", "line", "RUL")


def formula_rows(df: DataFrame, formula: str = FORMULA) -> DataFrame:
    """Label and feature vector from an additive formula; rows with a null term drop."""
    model = RFormula(formula=formula, handleInvalid="skip").fit(df)
    return model.transform(df)


def rul_formula_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = formula_rows(labelled(history(spark, tables_dir)))
    return rows.select("id", "cycle", F.col("label").cast("double").alias("label"),
                       vector_to_array("features").alias("features"))


def rul_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting max(0, mean training life - last cycle) for each test engine."""
    mean_life = max_cycle(history(spark, tables_dir)).agg(
        F.avg("max_cycle").alias("mean_life"))
    lives = max_cycle(recent(spark, tables_dir))
    paired = pair_by_rank(lives.select("id"), truth(spark, tables_dir)).join(lives, "id")
    life = mean_life.first()["mean_life"]
    pred = F.greatest(F.lit(0.0), F.lit(life) - F.col("max_cycle"))
    err = pred - F.col("RUL")
    return paired.agg(F.count(F.lit(1)).alias("engines"),
                      F.lit(life).cast("double").alias("mean_life"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def engine_sensor_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = history(spark, tables_dir).where(F.col("id").isNotNull())
    aggs = [F.max("cycle").alias("cycles"), F.count(F.lit(1)).alias("rows")]
    for s in FEATURE_SENSORS:
        aggs += [F.min(s).alias(f"{s}_min"), F.max(s).alias(f"{s}_max"),
                 F.avg(s).alias(f"{s}_mean")]
    return df.groupBy("id").agg(*aggs)


def longest_running_engines(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    lives = max_cycle(history(spark, tables_dir))
    top = lives.orderBy(F.desc("max_cycle"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("max_cycle"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "max_cycle")


def sensor_approx_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the wear sensors in one pass (rank error 1/accuracy)."""
    df = history(spark, tables_dir)
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    one = df.agg(*[F.percentile_approx(s, probs, accuracy).alias(s) for s in FEATURE_SENSORS])
    long = one.unpivot([], FEATURE_SENSORS, "sensor", "values")
    return long.select("sensor", F.posexplode("values").alias("i", "value")).select(
        "sensor", F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1)
        .alias("probability"), F.col("value").cast("float").alias("value"))


def engine_degradation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per engine, the least-squares slope of each wear sensor against cycle.

    A degradation-rate feature: how fast each sensor drifts over the engine's
    life.  One grouped aggregate (``regr_slope`` skips rows where either side
    is null); null when an engine has fewer than two distinct cycles.
    """
    df = history(spark, tables_dir).where(F.col("id").isNotNull())
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.regr_slope(F.col(s).cast("double"), F.col("cycle").cast("double")).alias(f"{s}_slope")
          for s in FEATURE_SENSORS])


def engine_sensor_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every sensor and setting with remaining life
    over the labelled training readings, strongest first by absolute value:
    the evidence behind the choice of model features."""
    df = history(spark, tables_dir)
    cols = [c for c in df.columns if c not in ("id", "cycle")]
    labelled_all = remaining_life(df)
    y = F.col("RUL").cast("double")

    def corr(c: str):
        # covariance over the standard deviations of the same non-null pairs;
        # null, not an error, for a constant column
        x = F.col(c).cast("double")
        paired_y = F.when(x.isNotNull(), y)
        return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(paired_y))

    one = labelled_all.agg(*[corr(c).alias(c) for c in cols],
                           *[F.count(F.col(c)).alias(f"n_{c}") for c in cols])
    long = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("correlation"),
                 F.col(f"n_{c}").alias("rows")) for c in cols])).alias("r")).select("r.*")
    return long.select("column_name", "rows", "correlation",
                       F.abs("correlation").alias("abs_correlation"))


def engine_cycle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of each training history: cycles missing between 1 and
    the engine's last cycle, and rows beyond one per recorded cycle."""
    df = history(spark, tables_dir).where(F.col("id").isNotNull())
    per = df.groupBy("id").agg(
        F.max("cycle").alias("max_cycle"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("cycle") >= 1, F.col("cycle"))).alias("distinct_cycles"))
    return per.select("id", "max_cycle", "rows", "distinct_cycles",
                      (F.greatest(F.col("max_cycle"), F.lit(0)) - F.col("distinct_cycles"))
                      .cast("long").alias("missing_cycles"),
                      (F.col("rows") - F.col("distinct_cycles")).alias("extra_rows"))


# DuckDB statements over the same tables, used by the tests.
ENGINE_MAX_CYCLE_SQL = """
SELECT id, max(cycle) AS max_cycle, count(*) AS rows FROM engine_history
WHERE id IS NOT NULL GROUP BY id
"""

RUL_LABEL_SQL = """
SELECT id, cycle, s9, s11, s14, s15,
       CAST(max(cycle) OVER (PARTITION BY id) - cycle AS INTEGER) AS RUL
FROM engine_history WHERE id IS NOT NULL
"""

ENGINE_LAST_CYCLE_SQL = """
SELECT id, cycle, s9, s11, s14, s15 FROM engine_recent r
WHERE id IS NOT NULL AND cycle = (SELECT max(cycle) FROM engine_recent m WHERE m.id = r.id)
"""

RUL_TRUTH_PAIRING_SQL = """
SELECT id, line, RUL FROM (
  SELECT id, row_number() OVER (ORDER BY id) AS rnk
  FROM (SELECT DISTINCT id FROM engine_recent WHERE id IS NOT NULL)) e
JOIN rul_truth t ON t.line = e.rnk
"""

RUL_FORMULA_FEATURES_SQL = """
SELECT id, cycle, CAST(RUL AS DOUBLE) AS label,
       [CAST(cycle AS DOUBLE), CAST(s9 AS DOUBLE), CAST(s11 AS DOUBLE), CAST(s14 AS DOUBLE),
        CAST(s15 AS DOUBLE)] AS features
FROM (SELECT *, max(cycle) OVER (PARTITION BY id) - cycle AS RUL
      FROM engine_history WHERE id IS NOT NULL)
WHERE s9 IS NOT NULL AND s11 IS NOT NULL AND s14 IS NOT NULL AND s15 IS NOT NULL
"""

RUL_BASELINE_RMSE_SQL = """
WITH life AS (SELECT avg(m) AS L FROM (SELECT max(cycle) AS m FROM engine_history
                                       WHERE id IS NOT NULL GROUP BY id)),
e AS (SELECT id, max(cycle) AS c, row_number() OVER (ORDER BY id) AS rnk
      FROM engine_recent WHERE id IS NOT NULL GROUP BY id)
SELECT count(*) AS engines, (SELECT L FROM life) AS mean_life,
       sqrt(avg(power(greatest(0.0, (SELECT L FROM life) - c) - RUL, 2))) AS rmse
FROM e JOIN rul_truth t ON t.line = e.rnk
"""

ENGINE_SENSOR_PROFILE_SQL = """
SELECT id, max(cycle) AS cycles, count(*) AS rows,
       min(s9) AS s9_min, max(s9) AS s9_max, avg(s9) AS s9_mean,
       min(s11) AS s11_min, max(s11) AS s11_max, avg(s11) AS s11_mean,
       min(s14) AS s14_min, max(s14) AS s14_max, avg(s14) AS s14_mean,
       min(s15) AS s15_min, max(s15) AS s15_max, avg(s15) AS s15_mean
FROM engine_history WHERE id IS NOT NULL GROUP BY id
"""

LONGEST_RUNNING_ENGINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_cycle DESC, id) AS INTEGER) AS rank, id, max_cycle
FROM (SELECT id, max(cycle) AS max_cycle FROM engine_history WHERE id IS NOT NULL GROUP BY id)
ORDER BY max_cycle DESC, id LIMIT 20
"""

ENGINE_DEGRADATION_RATE_SQL = """
SELECT id, count(*) AS rows,
       regr_slope(CAST(s9 AS DOUBLE), CAST(cycle AS DOUBLE)) AS s9_slope,
       regr_slope(CAST(s11 AS DOUBLE), CAST(cycle AS DOUBLE)) AS s11_slope,
       regr_slope(CAST(s14 AS DOUBLE), CAST(cycle AS DOUBLE)) AS s14_slope,
       regr_slope(CAST(s15 AS DOUBLE), CAST(cycle AS DOUBLE)) AS s15_slope
FROM engine_history WHERE id IS NOT NULL GROUP BY id
"""

ENGINE_CYCLE_GAPS_SQL = """
SELECT id, max(cycle) AS max_cycle, count(*) AS rows,
       count(DISTINCT cycle) FILTER (WHERE cycle >= 1) AS distinct_cycles,
       CAST(greatest(max(cycle), 0) - count(DISTINCT cycle) FILTER (WHERE cycle >= 1) AS BIGINT) AS missing_cycles,
       count(*) - count(DISTINCT cycle) FILTER (WHERE cycle >= 1) AS extra_rows
FROM engine_history WHERE id IS NOT NULL GROUP BY id
"""

_SENSOR_COLUMNS = ["setting1", "setting2", "setting3"] + [f"s{i}" for i in range(1, 22)]
ENGINE_SENSOR_CORRELATION_SQL = """
WITH l AS (SELECT *, max(cycle) OVER (PARTITION BY id) - cycle AS RUL
           FROM engine_history WHERE id IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS rows, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN NULL "
    f"ELSE corr(CAST({c} AS DOUBLE), CAST(RUL AS DOUBLE)) END AS correlation, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 THEN NULL "
    f"ELSE abs(corr(CAST({c} AS DOUBLE), CAST(RUL AS DOUBLE))) END AS abs_correlation FROM l"
    for c in _SENSOR_COLUMNS)
