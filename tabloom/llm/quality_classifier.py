"""A quality score from a sparse ensemble of rules.

Shallow trees over statistics of the text propose rules: every path from a root
is a conjunction of comparisons.  A lasso-penalised logistic regression keeps the
rules that matter and weighs them.  What remains is a sum of weighted CASE
expressions, so scoring is plain column arithmetic.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.quality_rules import RATIOS, with_ratios
from tabloom.llm.spread import settled
from tabloom.llm.text_stats import with_text_stats
from tabloom.sources.tables import read_table

FEATURES = {**RATIOS, "log_words": "log1p(n_words)"}
TREES = 20
DEPTH = 3
LASSO = 0.001
SEED = 17

Rule = tuple[tuple[str, str, float], ...]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every root-to-node path in the printed form of a tree ensemble, each once.

    A path is a tuple of (feature name, comparison, threshold).
    """
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        node = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not node:
            continue
        depth = len(node[1])
        path = [(d, c) for d, c in path if d < depth]
        path.append((depth, (names[int(node[2])], node[3], float(node[4]))))
        found[tuple(sorted({c for _, c in path}))] = None
    return list(found)


def fires(rule: Rule) -> Column:
    """1.0 where all comparisons of the rule hold, else 0.0."""
    held = F.lit(True)
    for name, sign, threshold in rule:
        held = held & (F.col(name) > threshold if sign == ">" else F.col(name) <= threshold)
    return F.when(held, 1.0).otherwise(0.0)


def fit_rules(labelled: DataFrame, lasso: float = LASSO) -> tuple[float, dict[Rule, float]]:
    """Intercept and non-zero rule weights that predict ``quality`` from the features.

    With labels of one kind only, or none, there are no rules and the intercept
    alone says how common label 1 is.
    """
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return (0.0 if not counts else 5.0 if 1 in counts else -5.0), {}
    names = list(FEATURES)
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(
        labelled.select("quality", *names))
    forest = RandomForestClassifier(
        labelCol="quality", numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=SEED,
        featureSubsetStrategy="onethird").fit(assembled)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return 0.0, {}
    fired = labelled.select("quality", F.array(*map(fires, rules)).alias("fired"))
    columns = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))],
                              outputCol="features").transform(
        fired.select("quality", *[F.col("fired")[i].alias(f"r{i}") for i in range(len(rules))]))
    model = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=lasso,
                               maxIter=50, standardization=False).fit(
        columns.select("quality", "features"))
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return float(model.intercept), weights


def score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The ensemble as one column: the chance of label 1."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + weight * fires(rule)
    return 1 / (1 + F.exp(-total))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by id, whose labels no model sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (chance of good quality) and ``predicted``.

    Only the text enters the score.  Null texts count as empty and get a score
    too; documents with a null id are never trained on; null labels are ignored.
    """
    stats = with_ratios(settled(with_text_stats(docs.select("doc_id", "text"))), FEATURES)
    labelled = settled(
        stats.where(~held_out()).join(
            labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id"))
    intercept, weights = fit_rules(labelled)
    scored = stats.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                          score(intercept, weights).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    return classify(read_table(spark, tables_dir, "documents"),
                    read_table(spark, tables_dir, "labels"))
