"""Subscriber segments: the leaves of a churn tree as rules that staff can read and run."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.models import spread_for_training
from tabloom.plans.churn import LABEL, SEED, clean, numeric_columns, string_columns, subscribers
from tabloom.plans.churn_model import DEPTH, bins_needed, tree_pipeline


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "''") + "'"


def one_of(column: str, labels: list[str], codes: set[int]) -> str:
    """The condition that ``column`` holds one of ``codes``; the code after the last label is null."""
    values = ", ".join(_text(labels[i]) for i in sorted(codes) if i < len(labels))
    known = f"{column} IN ({values})" if values else ""
    missing = f"{column} IS NULL" if len(labels) in codes else ""
    return f"({known} OR {missing})" if known and missing else known or missing or "FALSE"


def leaf_rules(root, numbers: list[str], strings: list[str], labels: list[list[str]]) -> list[str]:
    """One SQL condition per leaf below ``root``, a node of a fitted tree.

    The tree's features are ``numbers``, then the codes of ``strings``, which stand for ``labels``.
    """
    def walk(node, conditions: tuple[str, ...]) -> list[str]:
        if node.getClass().getSimpleName() == "LeafNode":
            return [" AND ".join(conditions) or "TRUE"]
        split = node.split()
        slot = split.featureIndex()
        if slot < len(numbers):
            limit = repr(split.threshold())
            left, right = f"{numbers[slot]} <= {limit}", f"{numbers[slot]} > {limit}"
        else:
            i = slot - len(numbers)
            sides = [{int(code) for code in side} for side in (split.leftCategories(), split.rightCategories())]
            left, right = (one_of(strings[i], labels[i], side) for side in sides)
        return walk(node.leftChild(), (*conditions, left)) + walk(node.rightChild(), (*conditions, right))

    return walk(root, ())


def segments(cleaned: DataFrame) -> DataFrame:
    """``rule``, ``rows``, ``churners`` and ``churn_rate`` of each leaf of a tree learnt from all rows.

    The tree predicts the churn rate.  For a label of 0 and 1 the variance that it
    reduces is half the Gini impurity, so it splits as a classifier does, but leaves that differ
    only in their rate stay apart.  Every row fulfils exactly one rule.
    """
    pipeline, _ = tree_pipeline(cleaned)
    tree = DecisionTreeRegressor(labelCol=LABEL, maxDepth=DEPTH, maxBins=bins_needed(cleaned), seed=SEED)
    rows = spread_for_training(cleaned).persist()
    try:
        model = Pipeline(stages=[*pipeline.getStages()[:-1], tree]).fit(rows)
    finally:
        rows.unpersist()
    rules = leaf_rules(model.stages[-1]._java_obj.rootNode(), numeric_columns(cleaned),
                       string_columns(cleaned), model.stages[0].labelsArray)
    rule = F.coalesce(*[F.when(F.expr(r), F.lit(r)) for r in rules])
    return cleaned.groupBy(rule.alias("rule")).agg(
        F.count("*").alias("rows"), F.sum(LABEL).cast("long").alias("churners")).withColumn(
        "churn_rate", F.col("churners") / F.col("rows"))


def churn_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segments of all subscribers, with how many of them left."""
    return segments(clean(subscribers(spark, tables_dir)))
