"""Flower species models: softmax regression (the Spark job) and one-vs-rest
L2 logistic regression on an exact-size split (the single-machine variant)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, OneVsRest
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.metrics import accuracy
from tabloom.operators.models import max_probability, spread_for_training
from tabloom.operators.split import exact_split, split_by_key
from tabloom.plans.flowers import KEY, MEASUREMENTS, SEED, complete_rows, specimens
from tabloom.sources.delimited import read_named
from tabloom.sources.schemas import SPECIMEN_SCHEMA

ELASTIC_NET = 0.2
REG = 0.0
ITERATIONS = 100


def fit_multinomial(train: DataFrame) -> PipelineModel:
    """Label index (most frequent first) + assembler + softmax regression."""
    indexer = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features")
    lr = LogisticRegression(family="multinomial", elasticNetParam=ELASTIC_NET, regParam=REG,
                            maxIter=ITERATIONS, standardization=True)
    train = spread_for_training(train).persist()
    try:
        model = Pipeline(stages=[indexer, assembler, lr]).fit(train)
    finally:
        train.unpersist()
    return model


def predict_species(model: PipelineModel, df: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = model.transform(df)
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)
    return out.withColumn("p_max", max_probability("probability"))


def split(df: DataFrame):
    return split_by_key(df, [KEY], 0.3, SEED)


def flower_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = split(complete_rows(specimens(spark, tables_dir)))
    model = fit_multinomial(train)
    return predict_species(model, test).select(KEY, "species", "predicted",
                                               F.col("p_max").alias("probability"))


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(species, feature, coefficient, intercept) of a fitted softmax model."""
    labels = model.stages[0].labels
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = [(labels[k], MEASUREMENTS[j], float(matrix[k][j]), float(intercepts[k]))
            for k in range(len(labels)) for j in range(len(MEASUREMENTS))]
    return spark.createDataFrame(rows, "species string, feature string, coefficient double, "
                                       "intercept double")


def flower_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = split(complete_rows(specimens(spark, tables_dir)))
    return coefficient_table(spark, fit_multinomial(train))


def flower_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One binary L2 logistic regression per species (C = 1, raw scale).

    Spark minimises mean log-loss + regParam/2 * |w|^2; with regParam = 1/n
    that is the summed log-loss + |w|^2 / 2 of a unit-strength penalty.
    """
    rows = complete_rows(specimens(spark, tables_dir))
    parts = exact_split(rows, 0.3, SEED)
    train = parts.where(F.col("side") == "train").drop("side").persist()
    test = parts.where(F.col("side") == "test").drop("side")
    try:
        n = train.count()
        indexer = StringIndexer(inputCol="species", outputCol="label",
                                stringOrderType="alphabetAsc")
        assembler = VectorAssembler(inputCols=MEASUREMENTS, outputCol="features")
        binary = LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                    standardization=False, fitIntercept=True, maxIter=200)
        model = Pipeline(stages=[indexer, assembler, OneVsRest(classifier=binary)]).fit(train)
    finally:
        train.unpersist()
    out = model.transform(test)
    out = IndexToString(inputCol="prediction", outputCol="predicted",
                        labels=model.stages[0].labels).transform(out)
    return out.select(KEY, "species", "predicted")


def multiclass_workflow(spark: SparkSession, csv_path: str, work_dir: str) -> DataFrame:
    """The flower job over headerless measurement lines, named on read."""
    return run_flower_job(spark, read_named(spark, csv_path, SPECIMEN_SCHEMA), work_dir)


def run_flower_job(spark: SparkSession, raw: DataFrame, work_dir: str) -> DataFrame:
    """The flower job over a named measurement table.

    Counts and leaves out rows with a null species or measurement, splits by
    id, trains the softmax model, writes its coefficient table and returns one
    summary row.
    """
    rows_read = raw.count()
    usable = complete_rows(raw).persist()
    try:
        rows_used = usable.count()
        train, test = split(usable)
        model = fit_multinomial(train)
        coefficient_table(spark, model).write.mode("overwrite").parquet(
            f"{work_dir}/coefficients")
        acc = accuracy(predict_species(model, test), "predicted", "species").first()
        classes = len(model.stages[0].labels)
    finally:
        usable.unpersist()
    return spark.createDataFrame(
        [(rows_read, rows_used, acc["rows"], classes, acc["accuracy"])],
        "rows_read bigint, rows_used bigint, test_rows bigint, classes int, accuracy double")
