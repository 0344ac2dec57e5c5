"""The click model: frequency-coded categorical features, boosted trees,
held-out evaluation, importances, persistence and batch scoring.

The saved pipeline holds the whole featuriser (hour-of-day derivation,
indexers, assembler) with the model, so a table of raw impressions can be
scored directly after loading it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.encode import CODE_SUFFIX, code_columns, frequency_indexer
from tabloom.operators.metrics import exact_auc
from tabloom.operators.models import (class_probability, importance_table, load_pipeline,
                                      data_version, is_current, model_location, save_model,
                                      slot_table, spread_for_training, vector_rows, weighted_rows)
from tabloom.operators.split import split_by_key
from tabloom.functions import serving_day
from tabloom.plans.clicks import (LABEL, SEED, chosen_feature_names, chosen_features,
                                  distinct_profile_of, impressions, rate_by_banner_position,
                                  rate_by_hour_of_day, with_hour_of_day)
from tabloom.session import work_path

# Spark SQL form of the hour-of-day derivation, for the saved featuriser.
HOUR_OF_DAY_SQL = "SELECT *, try_cast(substring(cast(hour AS string), 7, 2) AS int) AS hr FROM __THIS__"
TREES = 10
DEPTH = 10
MIN_BINS = 70
# Every task carries the trees since the last checkpoint.
CHECKPOINT_TREES = 3


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def fit_click_model(train: DataFrame, features: list[str], trees: int = TREES,
                    depth: int = DEPTH, seed: int = SEED) -> PipelineModel:
    """Fit hr derivation + one multi-column indexer + assembler + boosted trees.

    Codes are fitted on the training rows only; nulls and unseen values share
    one extra code, and the bin count covers every code.  Trees only see codes and
    label, so rows that agree in these are learned as one with their number as weight.
    """
    hr_stage = SQLTransformer(statement=HOUR_OF_DAY_SQL)
    staged = hr_stage.transform(train)
    indexer = frequency_indexer(features).fit(staged)
    bins = max([MIN_BINS] + [len(labels) + 1 for labels in indexer.labelsArray])
    assembler = VectorAssembler(inputCols=code_columns(features), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxIter=trees,
                        maxDepth=depth, maxBins=bins, seed=seed,
                        checkpointInterval=CHECKPOINT_TREES)
    coded = with_label(indexer.transform(staged)).select("label", *code_columns(features))
    training = spread_for_training(assembler.transform(weighted_rows(coded, bins))).persist()
    try:
        model = gbt.fit(training)
    finally:
        training.unpersist()
    return PipelineModel(stages=[hr_stage, indexer, assembler, model])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append probability of a click and a 0/1 prediction (probability > 0.5)."""
    scored = model.transform(df)
    p = class_probability("probability", 1)
    return scored.withColumn("p_click", p).withColumn(
        "predicted", F.when(F.col("p_click") > 0.5, 1.0).otherwise(0.0))


def train_and_split(spark: SparkSession, df: DataFrame, features: list[str] | None = None):
    """Choose features on all rows unless they are given, split by id, fit on the training side."""
    features = features or chosen_feature_names(df)
    train, test = split_by_key(df, ["id"], 0.3, SEED)
    model = fit_click_model(train, features)
    return model, features, train, test


def click_gbt_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impressions(spark, tables_dir)
    model, _, _, test = train_and_split(spark, df)
    return score(model, test).select("id", LABEL, F.col("p_click").alias("probability"),
                                     F.col("predicted").alias("prediction"))


def evaluation(scored: DataFrame) -> DataFrame:
    """test_rows, exact AUC of the probability, accuracy of the 0/1 prediction
    (1 exactly when the probability is above 0.5), from one scoring pass."""
    return exact_auc(scored, "p_click", LABEL, threshold=0.5).select(
        F.col("rows").alias("test_rows"), "auc", "accuracy")


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side (joined on a constant key)."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")


def click_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impressions(spark, tables_dir)
    model, _, _, test = train_and_split(spark, df)
    return evaluation(score(model, test))


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted versus observed click rate in equal-width probability bins."""
    b = F.least(F.floor(F.col("p_click") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("p_click").alias("mean_probability"),
        F.avg(F.col(LABEL).cast("double")).alias("click_rate")).select(
        "bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
        "rows", "mean_probability", "click_rate")


def click_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration of the click model on held-out impressions: in each tenth
    of the probability range, the mean predicted probability against the
    observed click rate."""
    model, _, _, test = train_and_split(spark, impressions(spark, tables_dir))
    return calibration(score(model, test))


def click_daily_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC of the click model per serving day, to see whether the
    model degrades over the data's time span (rows without a valid hour
    carry no day and are left out)."""
    model, _, _, test = train_and_split(spark, impressions(spark, tables_dir))
    scored = score(model, test).withColumn("day", serving_day("hour")).where(
        F.col("day").isNotNull())
    return exact_auc(scored, "p_click", LABEL, group_col="day").select(
        "day", F.col("rows").alias("test_rows"), "positives", "auc")


def importances(spark: SparkSession, model: PipelineModel, sample: DataFrame) -> DataFrame:
    """Importance per slot, slot names read from the assembled vector's metadata."""
    featurised = PipelineModel(stages=model.stages[:-1]).transform(sample)
    slots = slot_table(featurised).withColumn(
        "name", F.regexp_replace("name", f"{CODE_SUFFIX}$", ""))
    weights = vector_rows(spark, model.stages[-1].featureImportances, "importance")
    return importance_table(slots, weights)


def click_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = impressions(spark, tables_dir)
    model, _, _, test = train_and_split(spark, df)
    return importances(spark, model, test)


def run_click_job(spark: SparkSession, raw: DataFrame, work_dir: str,
                  model_path: str | None = None, trained_on: str = "") -> DataFrame:
    """The click job end to end over a raw impressions table.

    Stages the raw rows as Parquet (replacing earlier output), trains on the
    training side, saves featuriser and model together to ``model_path`` (by
    default below ``work_dir``) with the version of their data, and reloads them
    to score the test side.  The reports go to ``work_dir/reports``: click rates by
    banner position and by hour, distinct counts of all columns, the features
    chosen from them, and the importance of each.  Returns one summary row.
    """
    staged_path = f"{work_dir}/impressions"
    raw.write.mode("overwrite").parquet(staged_path)
    df = spark.read.parquet(staged_path)
    reports = f"{work_dir}/reports"
    for name, report in {"ctr_by_banner_position": rate_by_banner_position(df),
                         "ctr_by_hour_of_day": rate_by_hour_of_day(df),
                         "distinct_profile": distinct_profile_of(df).drop("position"),
                         "chosen_features": chosen_features(df)}.items():
        report.write.mode("overwrite").parquet(f"{reports}/{name}")
    chosen = spark.read.parquet(f"{reports}/chosen_features").orderBy("slot").collect()
    model, features, train, test = train_and_split(spark, df, [r["column_name"] for r in chosen])
    model_path = save_model(model, model_path or f"{work_dir}/model", trained_on)
    reloaded = load_pipeline(model_path)
    scored = score(reloaded, test)
    importances(spark, reloaded, test).write.mode("overwrite").parquet(
        f"{reports}/feature_importance")
    summary = evaluation(scored)
    rows = df.agg(F.count(F.lit(1)).alias("rows_read"))
    return _one_row(rows, summary.select("test_rows", "auc", "accuracy")).select(
        "rows_read", F.lit(len(features)).cast("int").alias("features"),
        "test_rows", "auc", "accuracy")


def click_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click job over the impressions table of ``tables_dir``.

    Its model replaces the one that ``click_batch_scoring`` uses for these tables.
    """
    table = impressions(spark, tables_dir)
    return run_click_job(spark, table, work_path(spark, "click_job", fresh=True),
                         model_home(spark, tables_dir), data_version(table))


def model_home(spark: SparkSession, tables_dir: str) -> str:
    """Where the click job keeps its model of these tables."""
    return model_location(work_path(spark, "models"), tables_dir, "click")


def saved_click_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> str:
    """Path of the click job's saved pipeline for these tables, trained now if there is
    none or the data have changed since."""
    path, table = model_path or model_home(spark, tables_dir), impressions(spark, tables_dir)
    version = data_version(table)
    if not is_current(spark, path, version):
        model, _, _, _ = train_and_split(spark, table)
        save_model(model, path, version)
    return path


def score_impressions(model_path: str, df: DataFrame) -> DataFrame:
    """Batch scoring with a saved featuriser and model; nothing is rejected."""
    scored = score(load_pipeline(model_path), df)
    return scored.select("id", F.col("p_click").alias("probability"),
                         F.col("predicted").alias("prediction"))


def click_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = saved_click_model(spark, tables_dir)
    return score_impressions(path, impressions(spark, tables_dir))


def click_featurised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and code vector per impression, codes fitted over all rows."""
    df = with_hour_of_day(impressions(spark, tables_dir))
    features = chosen_feature_names(df)
    indexer = frequency_indexer(features).fit(df)
    assembler = VectorAssembler(inputCols=code_columns(features), outputCol="features")
    out = assembler.transform(indexer.transform(df))
    return out.select("id", F.col(LABEL).cast("double").alias("label"),
                      vector_to_array("features").alias("features"))
