"""Click-through exploration and feature profiling of ad impressions.

These are the reporting steps of the click job: click rates by banner
position and hour of day, distinct-value profiles that pick categorical
features, data-quality counts, and hot-key reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions import hour_of_day, is_valid_hour, serving_day
from tabloom.operators import profile
from tabloom.operators.encode import value_codes
from tabloom.operators.metrics import exact_auc
from tabloom.operators.rates import rate_by_values
from tabloom.operators.reshape import melt_as_text
from tabloom.operators.split import keyed_sides
from tabloom.sources.tables import read_table

MAX_CATEGORIES = 70
LABEL = "click"
SEED = 42
# Integer columns screened one at a time as click scores.
SCORE_COLUMNS = ["C1", "banner_pos", "device_type", "device_conn_type",
                 "C14", "C15", "C16", "C17", "C18", "C19", "C20", "C21", "hr"]


def impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_impressions")


def with_hour_of_day(df: DataFrame) -> DataFrame:
    """Append ``hr`` as the last column."""
    return df.withColumn("hr", hour_of_day("hour"))


def impressions_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impressions(spark, tables_dir)
    return df.select("id", "hour", hour_of_day("hour").alias("hr"))


def rate_by_banner_position(df: DataFrame) -> DataFrame:
    """Clicks per impression for each banner position; null is its own group.

    The denominator counts non-null positions, so the null group has no
    impressions and a null rate, but keeps its clicks.
    """
    agg = df.groupBy("banner_pos").agg(
        F.count("banner_pos").alias("impressions"),
        F.sum(LABEL).cast("long").alias("clicks"))
    return agg.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                              F.col("impressions")))


def ctr_by_banner_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_by_banner_position(impressions(spark, tables_dir))


def rate_by_hour_of_day(df: DataFrame) -> DataFrame:
    """Clicks per hour of day; the denominator counts non-null raw hours."""
    agg = with_hour_of_day(df).groupBy("hr").agg(F.sum(LABEL).cast("long").alias("clicks"),
                                             F.count("hour").alias("hour_count"))
    return agg.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"),
                                              F.col("hour_count")))


def ctr_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_by_hour_of_day(impressions(spark, tables_dir))


def click_rate_by_position_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way click-rate table: banner position by hour of day.

    Shows whether position effects change through the day; nulls of either
    key form their own groups and every row counts.
    """
    df = with_hour_of_day(impressions(spark, tables_dir))
    agg = df.groupBy("banner_pos", "hr").agg(F.count(F.lit(1)).alias("impressions"),
                                             F.sum(LABEL).cast("long").alias("clicks"))
    return agg.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def distinct_profile_of(df: DataFrame) -> DataFrame:
    return profile.distinct_profile(with_hour_of_day(df))


def impressions_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_profile_of(impressions(spark, tables_dir)).drop("position")


def impressions_approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_hour_of_day(impressions(spark, tables_dir))
    return profile.approx_distinct_profile(df).drop("position")


def chosen_features(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Columns (hr included) with at most ``max_categories`` values, by slot.

    A one-pass sketch screens out columns far above the limit (device ids,
    IPs, domains), so the exact distinct count, which shuffles every distinct
    value, only runs on the columns near or below it.  The screen keeps any
    column whose estimate is within twice the limit plus a margin, far wider
    than the sketch's error, so the kept set equals the exact rule's.
    """
    df = with_hour_of_day(df)
    columns = [(c, k) for c, k in profile.profile_columns(df) if c != LABEL]
    estimates = profile.approx_distinct_profile(df, columns).collect()
    screen = 2 * max_categories + 10
    near = {r["column_name"] for r in estimates if r["approx_distinct"] <= screen}
    candidates = [(c, k) for c, k in columns if c in near]
    if not candidates:
        return profile.low_cardinality(
            profile.distinct_profile(df, columns).limit(0), max_categories)
    exact = profile.distinct_profile(df, candidates)
    return profile.low_cardinality(exact, max_categories, exclude=[LABEL])


def chosen_feature_names(df: DataFrame, max_categories: int = MAX_CATEGORIES) -> list[str]:
    """Kept column names in slot order (one row per column reaches the driver)."""
    rows = chosen_features(df, max_categories).orderBy("slot").collect()
    return [r["column_name"] for r in rows]


def low_cardinality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chosen_features(impressions(spark, tables_dir))


def click_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of every kept column's values, over all rows."""
    df = with_hour_of_day(impressions(spark, tables_dir))
    kept = chosen_feature_names(df)
    return value_codes(df, kept, order="frequency", values_per_column=MAX_CATEGORIES)


def impressions_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of each distinct impression id, a seeded function of the id alone."""
    return keyed_sides(impressions(spark, tables_dir), ["id"], 0.3, SEED)


def click_rate_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_hour_of_day(impressions(spark, tables_dir))
    kept = chosen_feature_names(df)
    return rate_by_values(df, kept, LABEL, "impressions", "clicks", "ctr")


def click_univariate_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each integer column taken alone as a click score.

    A column without values has no rows and a null area.
    """
    df = with_hour_of_day(impressions(spark, tables_dir))
    long = melt_as_text(df, SCORE_COLUMNS, keep=[LABEL]).where(F.col("value").isNotNull())
    scored = long.select("column_name", F.col("value").cast("long").alias("score"), LABEL)
    names = spark.createDataFrame([(c,) for c in SCORE_COLUMNS], "column_name string")
    return names.join(exact_auc(scored, "score", LABEL, group_col="column_name"),
                      "column_name", "left").na.fill(0, ["rows", "positives"])


def impressions_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct impression rows (all 24 columns equal, null equal to null)."""
    return impressions(spark, tables_dir).dropDuplicates()


def impressions_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quality_counts(impressions(spark, tables_dir), "hour", is_valid_hour)


def top_devices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` devices with most impressions, ties by device id.

    The per-device aggregate is partial on the map side, so a device holding a
    large share of rows is folded before the shuffle; the top-k is taken
    without a global sort.
    """
    df = impressions(spark, tables_dir).where(F.col("device_id").isNotNull())
    per = df.groupBy("device_id").agg(F.count(F.lit(1)).alias("impressions"),
                                      F.sum(LABEL).cast("long").alias("clicks"))
    top = per.orderBy(F.desc("impressions"), F.asc("device_id")).limit(k)
    w = Window.orderBy(F.desc("impressions"), F.asc("device_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_id",
                      "impressions", "clicks",
                      (F.col("clicks") / F.col("impressions")).alias("ctr"))


def click_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impressions(spark, tables_dir).where(is_valid_hour("hour"))
    return df.groupBy(serving_day("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("id").alias("distinct_impressions"),
        F.sum(LABEL).cast("long").alias("clicks"),
        (F.sum(LABEL) / F.count(F.lit(1))).alias("ctr"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("site_id").alias("sites"))


# DuckDB statements over the same tables, used by the tests as independent
# statements of what each query returns.
HR_SQL = "TRY_CAST(substr(CAST(hour AS VARCHAR), 7, 2) AS INTEGER)"
VALID_HOUR_SQL = (
    "(hour IS NOT NULL AND regexp_full_match(CAST(hour AS VARCHAR), "
    "'[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])([01][0-9]|2[0-3])'))")

IMPRESSIONS_HOUR_OF_DAY_SQL = f"SELECT id, hour, {HR_SQL} AS hr FROM ad_impressions"

CTR_BY_BANNER_POSITION_SQL = """
SELECT banner_pos, count(banner_pos) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CASE WHEN count(banner_pos) = 0 THEN NULL
            ELSE CAST(sum(click) AS DOUBLE) / count(banner_pos) END AS ctr
FROM ad_impressions GROUP BY banner_pos
"""

CTR_BY_HOUR_OF_DAY_SQL = f"""
SELECT hr, CAST(sum(click) AS BIGINT) AS clicks, count(hour) AS hour_count,
       CASE WHEN count(hour) = 0 THEN NULL ELSE CAST(sum(click) AS DOUBLE) / count(hour) END AS ctr
FROM (SELECT *, {HR_SQL} AS hr FROM ad_impressions) GROUP BY hr
"""

_PROFILED = [("site_id", "string"), ("site_domain", "string"), ("site_category", "string"),
             ("app_id", "string"), ("app_domain", "string"), ("app_category", "string"),
             ("device_id", "string"), ("device_ip", "string"), ("device_model", "string"),
             ("click", "int"), ("hour", "int"), ("C1", "int"), ("banner_pos", "int"),
             ("device_type", "int"), ("device_conn_type", "int")] + [
             (f"C{i}", "int") for i in range(14, 22)] + [("hr", "int")]
_POSITION = {name: i for i, name in enumerate(
    ["click", "hour", "C1", "banner_pos", "site_id", "site_domain", "site_category", "app_id",
     "app_domain", "app_category", "device_id", "device_ip", "device_model", "device_type",
     "device_conn_type"] + [f"C{i}" for i in range(14, 22)] + ["hr"])}

IMPRESSIONS_DISTINCT_PROFILE_SQL = f"""
WITH t AS (SELECT *, {HR_SQL} AS hr FROM ad_impressions)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{k}' AS column_type, count(DISTINCT \"{c}\") AS distinct_count FROM t"
    for c, k in _PROFILED)

LOW_CARDINALITY_COLUMNS_SQL = f"""
WITH p AS ({IMPRESSIONS_DISTINCT_PROFILE_SQL}),
pos AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for c, i in _POSITION.items())}) v(column_name, position))
SELECT column_name, column_type, distinct_count,
       CAST(row_number() OVER (ORDER BY CASE WHEN column_type = 'string' THEN 0 ELSE 1 END,
                                     distinct_count, position) - 1 AS INTEGER) AS slot
FROM p JOIN pos USING (column_name)
WHERE distinct_count <= 70 AND column_name <> 'click'
"""

_KEPT_LONG = f"""
t AS (SELECT *, {HR_SQL} AS hr FROM ad_impressions),
kept AS (SELECT column_name FROM ({LOW_CARDINALITY_COLUMNS_SQL})),
long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, click FROM t"
    for c, _ in _PROFILED if c != "click") + ")"

CLICK_FEATURE_INDEX_SQL = f"""
WITH {_KEPT_LONG},
f AS (SELECT column_name, value, count(*) AS frequency FROM long
      WHERE value IS NOT NULL AND column_name IN (SELECT column_name FROM kept)
      GROUP BY column_name, value)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS code
FROM f
"""

CLICK_RATE_BY_DIMENSION_SQL = f"""
WITH {_KEPT_LONG}
SELECT column_name, value, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM long WHERE column_name IN (SELECT column_name FROM kept)
GROUP BY column_name, value
"""

CLICK_UNIVARIATE_AUC_SQL = f"""
WITH t AS (SELECT *, {HR_SQL} AS hr FROM ad_impressions),
long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS BIGINT) AS score, click FROM t WHERE \"{c}\" IS NOT NULL"
    for c in SCORE_COLUMNS) + """),
s AS (SELECT column_name, score, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN click = 1 THEN 0 ELSE 1 END) AS neg
      FROM long GROUP BY column_name, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY column_name ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before FROM s)
SELECT column_name, CAST(coalesce(sum(pos) + sum(neg), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (neg_before + neg * 0.5)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM (VALUES """ + ", ".join(f"('{c}')" for c in SCORE_COLUMNS) + """) n(column_name)
LEFT JOIN c USING (column_name) GROUP BY column_name
"""

IMPRESSIONS_DEDUP_SQL = "SELECT DISTINCT * FROM ad_impressions"

_STRINGS = [c for c, k in _PROFILED if k == "string"]
_ALL_COLUMNS = ["id", "click", "hour", "C1", "banner_pos"] + _STRINGS + [
    "device_type", "device_conn_type"] + [f"C{i}" for i in range(14, 22)]
IMPRESSIONS_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'nulls' AS \"check\", '{c}' AS column_name, CAST(count(*) - count(\"{c}\") AS BIGINT) AS count FROM ad_impressions"
     for c in _ALL_COLUMNS]
    + [f"SELECT 'long', '{c}', CAST(count(*) FILTER (WHERE length(\"{c}\") > 100) AS BIGINT) FROM ad_impressions"
       for c in _STRINGS]
    + [f"SELECT 'malformed_hour', 'hour', CAST(count(*) FILTER (WHERE hour IS NOT NULL AND NOT {VALID_HOUR_SQL}) AS BIGINT) FROM ad_impressions",
       "SELECT 'rows', NULL, CAST(count(*) AS BIGINT) FROM ad_impressions",
       "SELECT 'repeated_rows', NULL, CAST((SELECT count(*) FROM ad_impressions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_impressions)) AS BIGINT)"])

TOP_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, device_id) AS INTEGER) AS rank,
       device_id, impressions, clicks, CAST(clicks AS DOUBLE) / impressions AS ctr
FROM (SELECT device_id, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks
      FROM ad_impressions WHERE device_id IS NOT NULL GROUP BY device_id)
ORDER BY impressions DESC, device_id LIMIT 20
"""

CLICK_DAILY_SUMMARY_SQL = f"""
SELECT make_date(2000 + CAST(substr(CAST(hour AS VARCHAR), 1, 2) AS INTEGER),
                 CAST(substr(CAST(hour AS VARCHAR), 3, 2) AS INTEGER),
                 CAST(substr(CAST(hour AS VARCHAR), 5, 2) AS INTEGER)) AS day,
       count(*) AS impressions, count(DISTINCT id) AS distinct_impressions,
       CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(click) AS DOUBLE) / count(*) AS ctr,
       count(DISTINCT device_id) AS devices, count(DISTINCT site_id) AS sites
FROM ad_impressions WHERE {VALID_HOUR_SQL} GROUP BY 1
"""

CLICK_RATE_BY_POSITION_AND_HOUR_SQL = f"""
SELECT banner_pos, hr, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM (SELECT *, {HR_SQL} AS hr FROM ad_impressions) GROUP BY banner_pos, hr
"""
