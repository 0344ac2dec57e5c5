"""MLlib helpers: probabilities, fold columns, tuning tables, importances and
model persistence.

Only model-sized values (metadata, coefficients, importances) come to the
driver; scores and metrics stay DataFrames.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tabloom.operators.ordinal import dense_ordinal
from tabloom.operators.split import key_hash
from tabloom.session import shared_dir


# Starting a task of a learner's pass costs about as much as reading this many bytes.
PASS_BYTES = 1 << 21
# Up to so many tasks cost no time, since one fit alone would leave cores idle.
CORES_AT_LEAST = 8
# Plain values that a task merges; its table of distinct rows takes a few times as much memory.
MERGED_BYTES = 1 << 25


def training_partitions(rows: int, columns: int, alone: bool = True) -> int:
    """How many partitions suit a table of ``rows`` x ``columns`` plain values (8 bytes each).

    Learners go over their data hundreds of times, with one task per partition each
    time.  Few partitions keep cores idle, many cost more to start than to run.  So
    the number and the size of partitions both grow with the square root of the
    data: 4,000 rows of 7 columns take 2, 60 million take 80, and a terabyte 1,400.
    When several fits run at once (not ``alone``), they keep the cores busy together,
    and each takes half as many or fewer.
    """
    share = 8 * rows * columns / PASS_BYTES
    if not alone:
        return max(1, round(share ** 0.5))
    return max(1, min(CORES_AT_LEAST, round((32 * share) ** 0.5)), round((4 * share) ** 0.5))


def spread_for_training(df: DataFrame, partitions: int | None = None, alone: bool = True) -> DataFrame:
    """Deal training rows into ``partitions`` by a hash of their plain columns, in a fixed order.

    The default follows from the size of the data alone, whatever the session or the
    cluster; see ``training_partitions``.  A row's place depends on its values and that
    number, so fits that sample rows can be repeated.
    """
    keys = [f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType)]
    partitions = partitions or training_partitions(df.count(), len(keys), alone)
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def weighted_rows(df: DataFrame, least: int) -> DataFrame:
    """Each distinct row once, with the number of its copies as ``weight``.

    Learners refuse codes with more values than there are rows, so a table with
    fewer than ``least`` distinct rows keeps its copies, with weight 1.  The number of
    tasks grows with the data, whatever the session's, so that each needs the same memory.
    """
    shared_dir(df.sparkSession)  # for the checkpoint
    tasks = max(CORES_AT_LEAST, math.ceil(8 * df.count() * len(df.columns) / MERGED_BYTES))
    distinct = df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count("*").cast("double").alias("weight")).checkpoint()
    return distinct if distinct.count() >= least else df.withColumn("weight", F.lit(1.0))


def class_probability(col: str = "probability", index: int = 1) -> Column:
    """Probability of class ``index`` from an MLlib probability vector; 0 for a class
    that the training data lacked."""
    return F.coalesce(F.get(vector_to_array(F.col(col)), F.lit(index)), F.lit(0.0))


def max_probability(col: str = "probability") -> Column:
    return F.array_max(vector_to_array(F.col(col)))


def fold_column(key_cols: Sequence[str], folds: int = 3, seed: int = 7) -> Column:
    """Fold number in [0, folds) from a seeded hash of the key, so a key
    (customer, engine) lies in exactly one fold."""
    return F.pmod(key_hash(seed, *key_cols), F.lit(folds)).cast("int")


_SLOT = "array<struct<idx:int,name:string>>"
ML_ATTR_SCHEMA = f"struct<attrs:struct<nominal:{_SLOT},numeric:{_SLOT},binary:{_SLOT}>>"


def balanced_folds(df: DataFrame, key_col: str, folds: int = 3, seed: int = 7) -> DataFrame:
    """(key, fold) with keys dealt round-robin into ``folds`` in seeded-hash order.

    Every fold gets keys whenever there are at least ``folds`` of them, even
    for a handful of engines, and the assignment depends on the keys and the
    seed alone.  The ranking is the exact distributed ordinal; the result has
    one row per key.
    """
    keys = (df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
            .withColumn("_h", key_hash(seed, key_col)))
    ranked = dense_ordinal(keys, "_h", "_rank")
    return keys.join(ranked, "_h", "inner").select(
        key_col, F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int").alias("fold"))


def slot_table(df: DataFrame, features_col: str = "features") -> DataFrame:
    """(slot, name) for every slot of an assembled vector, parsed from the
    column's ``ml_attr`` metadata JSON; nominal, numeric and binary slots alike."""
    spark = df.sparkSession
    meta = json.dumps(df.schema[features_col].metadata.get("ml_attr", {}))
    parsed = spark.createDataFrame([(meta,)], "meta string").select(
        F.from_json("meta", ML_ATTR_SCHEMA).alias("m"))
    kinds = [parsed.select(F.explode(f"m.attrs.{kind}").alias("a"))
             for kind in ("nominal", "numeric", "binary")]
    slots = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    return slots.select(F.col("a.idx").alias("slot"), F.col("a.name").alias("name"))


def vector_rows(spark: SparkSession, vector, value_col: str = "value") -> DataFrame:
    """(slot, value) rows of a model vector, counting slots from 0."""
    one = spark.createDataFrame([(vector,)], ["v"])
    return one.select(F.posexplode(vector_to_array("v")).alias("slot", value_col)).select(
        F.col("slot").cast("int").alias("slot"), value_col)


def importance_table(slots: DataFrame, importances: DataFrame) -> DataFrame:
    """Join slot names to importances by slot and rank them (1 = most important,
    ties by slot)."""
    w = Window.orderBy(F.desc("importance"), F.asc("slot"))
    return slots.join(importances, "slot", "inner").select(
        "slot", F.col("name").alias("feature"), "importance",
        F.row_number().over(w).cast("int").alias("rank"))


def data_version(table: DataFrame) -> str:
    """A digest of the files that ``table`` is read from: their paths, sizes and times of change."""
    files = table.select("_metadata.file_path", "_metadata.file_size",
                         "_metadata.file_modification_time").distinct()
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64(*files.columns)).alias("digest")).first()
    return f"{row['n']}:{row['digest']}"


def save_model(model, path: str, trained_on: str = "") -> str:
    """Save a fitted model or pipeline, replacing earlier output.

    ``trained_on`` is the version of the training data.  It is written last, so a
    model without it was cut short.
    """
    model.write().overwrite().save(path)
    SparkSession.active().createDataFrame([(trained_on,)], "version string").write.parquet(
        f"{path}/trained_on")
    return path


def is_current(spark: SparkSession, path: str, trained_on: str) -> bool:
    """Whether ``path`` holds a complete model that was trained on that version of the data."""
    if not path_exists(spark, f"{path}/trained_on"):
        return False
    row = spark.read.schema("version string").parquet(f"{path}/trained_on").first()
    return row is not None and row["version"] == trained_on


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_location(base: str, tables_dir: str, name: str) -> str:
    """A stable model folder for the tables in ``tables_dir``."""
    tag = re.sub(r"[^A-Za-z0-9]+", "_", tables_dir.rstrip("/").split("/")[-1]).strip("_")
    digest = hashlib.sha1(tables_dir.encode()).hexdigest()[:10]
    return f"{base}/{name}/{tag}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
