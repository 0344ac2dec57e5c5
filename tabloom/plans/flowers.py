"""Flower species: label indexing, a fixed petal-length rule and its measures.

Species labels arrive with case and white-space variants; they are
normalised (trimmed, lower-cased) before any grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions import normalise_label
from tabloom.operators.metrics import accuracy, classification_report, confusion_matrix
from tabloom.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
KEY = "specimen_id"
SEED = 42

# The fixed rule: petal length below 2.85 cm, below 4.75 cm, otherwise.
RULE_CUTS = [(2.85, "albiflora"), (4.75, "rubiflora")]
RULE_OTHERWISE = "caeruliflora"


def specimens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "specimens")


def with_species(df: DataFrame) -> DataFrame:
    """Normalise species and drop rows without one."""
    return df.withColumn("species", normalise_label("species")).where(
        F.col("species").isNotNull())


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows usable for training: a species and all four measurements."""
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & F.col(c).isNotNull()
    return with_species(df).where(cond)


def petal_rule(petal_length: Column | str = "petal_length") -> Column:
    col = F.col(petal_length) if isinstance(petal_length, str) else petal_length
    out = F.when(col < RULE_CUTS[0][0], F.lit(RULE_CUTS[0][1]))
    for cut, name in RULE_CUTS[1:]:
        out = out.when(col < cut, F.lit(name))
    return out.otherwise(F.lit(RULE_OTHERWISE))


def _rule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_species(specimens(spark, tables_dir)).where(F.col("petal_length").isNotNull())
    return df.select("species", petal_rule().alias("predicted"))


def flower_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label 0..k-1 per normalised species, most rows first, ties by name."""
    counts = with_species(specimens(spark, tables_dir)).groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc("species"))
    return counts.select("species", "rows", (F.row_number().over(w) - 1).cast("int").alias("label"))


def flower_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(_rule_rows(spark, tables_dir), "predicted", "species")


def flower_rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(_rule_rows(spark, tables_dir), "species", "predicted")


def flower_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    cm = confusion_matrix(_rule_rows(spark, tables_dir), "species", "predicted")
    return classification_report(cm, "species")


def flower_summary_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_species(specimens(spark, tables_dir))
    return df.groupBy("species").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c).alias(f"mean_{c}") for c in MEASUREMENTS])


# DuckDB statements over the same tables, used by the tests.
_NORM = "lower(trim(species))"
_RULE = ("CASE WHEN petal_length < 2.85 THEN 'albiflora' WHEN petal_length < 4.75 "
         "THEN 'rubiflora' ELSE 'caeruliflora' END")
_RULE_ROWS = (f"SELECT {_NORM} AS species, {_RULE} AS predicted FROM specimens "
              "WHERE species IS NOT NULL AND petal_length IS NOT NULL")

FLOWER_LABEL_INDEX_SQL = f"""
SELECT species, rows, CAST(row_number() OVER (ORDER BY rows DESC, species) - 1 AS INTEGER) AS label
FROM (SELECT {_NORM} AS species, count(*) AS rows FROM specimens WHERE species IS NOT NULL GROUP BY 1)
"""

FLOWER_RULE_ACCURACY_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE species = predicted) AS correct,
       CAST(count(*) FILTER (WHERE species = predicted) AS DOUBLE) / count(*) AS accuracy
FROM ({_RULE_ROWS})
"""

FLOWER_RULE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_RULE_ROWS}),
cls AS (SELECT species AS c FROM r UNION SELECT predicted FROM r)
SELECT a.c AS actual, p.c AS predicted,
       (SELECT count(*) FROM r WHERE r.species = a.c AND r.predicted = p.c) AS count
FROM cls a, cls p
"""

FLOWER_RULE_REPORT_SQL = f"""
WITH r AS ({_RULE_ROWS}),
cls AS (SELECT species AS c FROM r UNION SELECT predicted FROM r),
m AS (SELECT c,
        (SELECT count(*) FROM r WHERE species = c AND predicted = c) AS tp,
        (SELECT count(*) FROM r WHERE predicted = c) AS pn,
        (SELECT count(*) FROM r WHERE species = c) AS support FROM cls),
s AS (SELECT c, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM m),
f AS (SELECT c, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0.0
                  ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM s)
SELECT c AS species, precision, recall, f1, support FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

FLOWER_SUMMARY_BY_CLASS_SQL = f"""
SELECT {_NORM} AS species, count(*) AS rows, avg(sepal_length) AS mean_sepal_length,
       avg(sepal_width) AS mean_sepal_width, avg(petal_length) AS mean_petal_length,
       avg(petal_width) AS mean_petal_width
FROM specimens WHERE species IS NOT NULL GROUP BY 1
"""
