"""Subscriber churn: cleaning, column roles, encodings, splits and rate reports.

Cleaning follows the churn job's order: repeated rows go first (on all
columns, so rows that differ only in year or month both survive), then the
calendar columns are dropped, then numeric nulls and NaN become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabloom.operators.encode import value_codes
from tabloom.operators.rates import rate_by_values
from tabloom.operators.split import exact_split, keyed_sides
from tabloom.sources.tables import read_table

LABEL = "churn"
KEY = "customerid"
CALENDAR = ["year", "month"]
SEED = 42


def subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscribers")


def clean(df: DataFrame, calendar=CALENDAR) -> DataFrame:
    """Drop repeated rows, then the calendar columns, then zero numeric nulls/NaN.

    Strings are left as they are, nulls included.
    """
    return df.dropDuplicates().drop(*calendar).na.fill(0)


def clean_all_nulls(df: DataFrame, calendar=CALENDAR) -> DataFrame:
    """The single-machine variant: every null becomes 0, null strings '0'."""
    return clean(df, calendar).na.fill("0")


def string_columns(df: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, StringType) and f.name not in exclude]


def column_roles(df: DataFrame, label: str = LABEL, excluded=(KEY,)) -> list[tuple]:
    """(name, type, role, slot) per column: numeric features first, then strings."""
    numeric = numeric_columns(df, exclude=(label, *excluded))
    strings = string_columns(df, exclude=(label, *excluded))
    slots = {c: i for i, c in enumerate(numeric + strings)}
    out = []
    for f in df.schema.fields:
        if f.name == label:
            role = "label"
        elif f.name in excluded:
            role = "excluded"
        elif isinstance(f.dataType, StringType):
            role = "categorical"
        elif isinstance(f.dataType, NumericType):
            role = "numeric"
        else:
            role = "numeric"
        out.append((f.name, f.dataType.simpleString(), role, slots.get(f.name)))
    return out


def churn_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(subscribers(spark, tables_dir))


def churn_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role and feature slot of each cleaned column (read from the cleaned schema)."""
    cleaned = clean(subscribers(spark, tables_dir))
    return spark.createDataFrame(column_roles(cleaned),
                                 "column_name string, data_type string, role string, slot int")


def churn_index_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean(subscribers(spark, tables_dir))
    return value_codes(cleaned, string_columns(cleaned), order="frequency")


def churn_index_alphabetical(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_all_nulls(subscribers(spark, tables_dir))
    return value_codes(cleaned, string_columns(cleaned), order="alphabetical")


def churn_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_sides(subscribers(spark, tables_dir), [KEY], 0.3, SEED)


def churn_exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_split(clean(subscribers(spark, tables_dir)), 0.3, SEED)


def churn_rate_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean(subscribers(spark, tables_dir))
    return rate_by_values(cleaned, string_columns(cleaned), LABEL,
                          "rows", "churners", "churn_rate")


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers, rows and churners per recorded (year, month)."""
    df = subscribers(spark, tables_dir).dropDuplicates()
    agg = df.groupBy("year", "month").agg(
        F.count_distinct(KEY).alias("subscribers"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("churners"))
    return agg.withColumn("churn_rate", F.try_divide(F.col("churners").cast("double"),
                                                     F.col("subscribers")))


def churn_tenure_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate by tenure month over cleaned snapshots: the survival view of
    the subscriber table (null tenures count as 0 after cleaning)."""
    cleaned = clean(subscribers(spark, tables_dir))
    agg = cleaned.groupBy("tenure_months").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("churners"))
    return agg.withColumn("churn_rate", F.col("churners") / F.col("rows"))


def churn_reason_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate by contract and payment method jointly, over cleaned rows,
    to find the riskiest combinations (null is its own group on either side)."""
    cleaned = clean(subscribers(spark, tables_dir))
    agg = cleaned.groupBy("contract", "payment_method").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("churners"))
    return agg.withColumn("churn_rate", F.col("churners") / F.col("rows"))


def churn_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-month cohort still present n months later.

    A customer's cohort is the month of its first snapshot; for every month
    offset, ``active`` counts the cohort's customers with a snapshot then.
    Both counts are grouped aggregates over (customer, month) pairs, so a
    large cohort costs no more than a small one.
    """
    months = subscribers(spark, tables_dir).select(
        KEY, (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct()
    first = months.groupBy(KEY).agg(F.min("m").alias("first_m"))
    joined = months.join(first, KEY, "inner")
    active = joined.groupBy("first_m", (F.col("m") - F.col("first_m")).alias("offset")).agg(
        F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("first_m").agg(F.count(F.lit(1)).alias("customers"))
    out = active.join(sizes, "first_m", "inner")
    return out.select(
        F.floor(F.col("first_m") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("first_m"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_start"),
        "customers", "active",
        (F.col("active") / F.col("customers")).alias("retention"))


# DuckDB statements over the same tables, used by the tests.
_NUMERIC = ["customerid", "paperless", "tenure_months", "monthly_charge", "total_charges",
            "data_gb", "voice_minutes", "support_calls", "late_payments", "churn"]
_DOUBLES = {"monthly_charge", "total_charges", "data_gb", "voice_minutes"}
_STRINGS = ["area", "plan", "contract", "payment_method"]


def _fill(c: str) -> str:
    if c in _DOUBLES:
        # NaN is matched by its text: DuckDB folds isnan() away using file statistics.
        return (f"CASE WHEN {c} IS NULL OR lower(CAST({c} AS VARCHAR)) = 'nan' THEN 0.0 "
                f"ELSE {c} END AS {c}")
    return f"coalesce({c}, 0) AS {c}"


CHURN_CLEAN_SQL = f"""
SELECT coalesce(customerid, 0) AS customerid, area, plan, contract, payment_method,
       {", ".join(_fill(c) for c in _NUMERIC if c != "customerid")}
FROM (SELECT DISTINCT * FROM subscribers)
"""

CHURN_INDEX_BY_FREQUENCY_SQL = f"""
WITH c AS ({CHURN_CLEAN_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{s}' AS column_name, {s} AS value FROM c" for s in _STRINGS)}),
f AS (SELECT column_name, value, count(*) AS frequency FROM long WHERE value IS NOT NULL
      GROUP BY column_name, value)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS code
FROM f
"""

CHURN_INDEX_ALPHABETICAL_SQL = f"""
WITH c AS ({CHURN_CLEAN_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{s}' AS column_name, coalesce({s}, '0') AS value FROM c" for s in _STRINGS)}),
f AS (SELECT column_name, value, count(*) AS frequency FROM long GROUP BY column_name, value)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM f
"""

CHURN_RATE_BY_DIMENSION_SQL = f"""
WITH c AS ({CHURN_CLEAN_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{s}' AS column_name, {s} AS value, churn FROM c" for s in _STRINGS)})
SELECT column_name, value, count(*) AS rows, CAST(sum(churn) AS BIGINT) AS churners,
       CAST(sum(churn) AS DOUBLE) / count(*) AS churn_rate
FROM long GROUP BY column_name, value
"""

MONTHLY_CHURN_RATE_SQL = """
SELECT year, month, count(DISTINCT customerid) AS subscribers, count(*) AS rows,
       count(*) FILTER (WHERE churn = 1) AS churners,
       CAST(count(*) FILTER (WHERE churn = 1) AS DOUBLE) / count(DISTINCT customerid) AS churn_rate
FROM (SELECT DISTINCT * FROM subscribers) GROUP BY year, month
"""

CHURN_TENURE_CURVE_SQL = f"""
SELECT tenure_months, count(*) AS rows, CAST(sum(churn) AS BIGINT) AS churners,
       CAST(sum(churn) AS DOUBLE) / count(*) AS churn_rate
FROM ({CHURN_CLEAN_SQL}) GROUP BY tenure_months
"""

CHURN_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT customerid, year * 12 + month - 1 AS m FROM subscribers),
f AS (SELECT customerid, min(m) AS first_m FROM s GROUP BY customerid),
a AS (SELECT f.first_m, s.m - f.first_m AS off, count(*) AS active
      FROM s JOIN f USING (customerid) GROUP BY 1, 2),
z AS (SELECT first_m, count(*) AS customers FROM f GROUP BY 1)
SELECT CAST(floor(a.first_m / 12) AS INTEGER) AS cohort_year,
       CAST(a.first_m % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.off AS INTEGER) AS months_since_start, z.customers, a.active,
       CAST(a.active AS DOUBLE) / z.customers AS retention
FROM a JOIN z USING (first_m)
"""

CHURN_REASON_PROFILE_SQL = f"""
SELECT contract, payment_method, count(*) AS rows, CAST(sum(churn) AS BIGINT) AS churners,
       CAST(sum(churn) AS DOUBLE) / count(*) AS churn_rate
FROM ({CHURN_CLEAN_SQL}) GROUP BY contract, payment_method
"""
