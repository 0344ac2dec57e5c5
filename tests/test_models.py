import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabloom.operators import models
from tabloom.operators.models import (class_probability, data_version, load_pipeline, save_model,
                                      training_partitions, weighted_rows)
from tabloom.plans import click_model, clicks, flower_model
from tabloom.plans.flowers import MEASUREMENTS


@pytest.fixture(scope="module")
def click_fit(spark, sf001):
    df = clicks.impressions(spark, sf001)
    return click_model.train_and_split(spark, df)


def test_click_scores_and_reload(spark, click_fit, tmp_path):
    model, features, _, test = click_fit
    first = click_model.score(model, test).select("id", "p_click", "predicted")
    path = save_model(model, str(tmp_path / "click"))
    again = click_model.score(load_pipeline(path), test).select("id", "p_click", "predicted")
    a = sorted((str(r.id), r.p_click, r.predicted) for r in first.collect())
    b = sorted((str(r.id), r.p_click, r.predicted) for r in again.collect())
    assert a == b
    assert all(0.0 <= p <= 1.0 and pred == (1.0 if p > 0.5 else 0.0) for _, p, pred in a)


def test_click_scoring_accepts_unseen_and_null(spark, click_fit, sf001):
    model, features, _, test = click_fit
    # made-up impression: never-seen categories and nulls everywhere they can be
    odd = test.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                 if f.name not in ("id", "click") else F.col(f.name)
                                 for f in test.schema.fields])
    odd = odd.withColumn("site_category", F.lit("never-seen"))
    scored = click_model.score(model, odd).collect()
    assert len(scored) == 1 and 0.0 <= scored[0].p_click <= 1.0


def test_click_importances(spark, click_fit):
    model, features, _, test = click_fit
    imp = click_model.importances(spark, model, test).collect()
    assert sorted(r.feature for r in imp) == sorted(features)
    assert [r.slot for r in sorted(imp, key=lambda r: r.slot)] == list(range(len(features)))
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-6)
    assert all(r.importance >= 0 for r in imp)
    assert sorted(r.rank for r in imp) == list(range(1, len(features) + 1))


def test_featurised_rows_codes(spark, sf001):
    rows = click_model.click_featurised_rows(spark, sf001)
    codes = clicks.click_feature_index(spark, sf001)
    kept = [r.column_name for r in clicks.low_cardinality_columns(spark, sf001).orderBy("slot").collect()]
    assert rows.count() == clicks.impressions(spark, sf001).count()
    first = rows.first()
    assert len(first.features) == len(kept)
    k = {r.column_name: r.cnt for r in codes.groupBy("column_name").agg(
        F.count("*").alias("cnt")).collect()}
    maxima = rows.select([F.max(F.col("features")[i]).alias(c) for i, c in enumerate(kept)]).first()
    for c in kept:
        assert maxima[c] <= k[c]


def test_flower_coefficients_reproduce_predictions(spark, sf001):
    from tabloom.plans.flowers import complete_rows, specimens
    train, test = flower_model.split(complete_rows(specimens(spark, sf001)))
    model = flower_model.fit_multinomial(train)
    coef = flower_model.coefficient_table(spark, model).collect()
    species = sorted({r.species for r in coef})
    w = {(r.species, r.feature): r.coefficient for r in coef}
    b = {r.species: r.intercept for r in coef}
    preds = flower_model.predict_species(model, test).collect()
    for r in preds:
        scores = [b[s] + sum(w[(s, m)] * r[m] for m in MEASUREMENTS) for s in species]
        assert species[int(np.argmax(scores))] == r.predicted


def test_one_vs_rest_quality(spark, sf001):
    out = flower_model.flower_one_vs_rest(spark, sf001).collect()
    acc = sum(r.species == r.predicted for r in out) / len(out)
    assert acc >= 0.9


def test_calibration_bins_cover_test_rows(spark, click_fit):
    model, _, _, test = click_fit
    scored = click_model.score(model, test)
    cal = click_model.calibration(scored).collect()
    assert sum(r.rows for r in cal) == test.count()
    for r in cal:
        assert r.lower <= r.mean_probability <= r.upper and 0 <= r.click_rate <= 1


def test_batch_scoring_ignores_partitioning(spark, click_fit, tmp_path, sf001):
    from collections import Counter
    model = click_fit[0]
    path = save_model(model, str(tmp_path / "saved"))
    df = clicks.impressions(spark, sf001)
    a = click_model.score_impressions(path, df)
    b = click_model.score_impressions(path, df.repartition(7))
    assert a.count() == df.count()
    assert Counter((str(r.id), r.probability, r.prediction) for r in a.collect()) == Counter(
        (str(r.id), r.probability, r.prediction) for r in b.collect())


def test_click_job_delivers_reports_and_the_model_that_scores(spark, sf0001, tmp_path):
    tables, work = str(tmp_path / "tables"), str(tmp_path / "job")
    table = f"{tables}/ad_impressions.parquet"
    clicks.impressions(spark, sf0001).write.parquet(table)
    df, home = clicks.impressions(spark, tables), str(tmp_path / "model")
    summary = click_model.run_click_job(spark, df, work, home, data_version(df)).first()
    assert summary.rows_read == df.count()

    def report(name):
        return spark.read.parquet(f"{work}/reports/{name}")

    for name, query in {"ctr_by_banner_position": clicks.ctr_by_banner_position,
                        "ctr_by_hour_of_day": clicks.ctr_by_hour_of_day,
                        "distinct_profile": clicks.impressions_distinct_profile,
                        "chosen_features": clicks.low_cardinality_columns}.items():
        want = query(spark, tables)
        assert report(name).columns == want.columns
        assert sorted(map(str, report(name).collect())) == sorted(map(str, want.collect()))
    assert report("feature_importance").count() == summary.features

    def saved_uid():
        return load_pipeline(click_model.saved_click_model(spark, tables, home)).uid

    first = saved_uid()
    assert saved_uid() == first
    df.limit(1500).write.mode("append").parquet(table)
    assert saved_uid() != first


def test_absent_class_has_no_chance(spark):
    one_class = spark.createDataFrame([(Vectors.dense([1.0]),)], ["probability"])
    assert one_class.select(class_probability().alias("p")).first().p == 0.0


def test_equal_rows_are_learned_once_with_their_number(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (1.0, 0.0), (0.0, 2.0)], "label double, code double")
    weighted = weighted_rows(rows, least=2).collect()
    assert sorted(map(tuple, weighted)) == [(0.0, 2.0, 1.0), (1.0, 0.0, 2.0)]
    assert [r.weight for r in weighted_rows(rows, least=3).collect()] == [1.0] * 3


def test_tasks_that_merge_equal_rows_grow_with_the_data(spark, monkeypatch):
    monkeypatch.setattr(models, "MERGED_BYTES", 800)
    rows = spark.range(4000).select(F.col("id").cast("double").alias("code"))
    weighted = weighted_rows(rows, least=2)
    assert weighted.count() == 4000 and weighted.rdd.getNumPartitions() == 40


def test_passes_over_training_rows_start_few_tasks():
    assert training_partitions(4_000, 7) == 2
    assert training_partitions(415_000, 7) == 8
    assert training_partitions(25_000_000, 7) < 100


def test_fits_that_run_at_once_need_fewer_tasks_each():
    assert training_partitions(415_000, 7, alone=False) == 3
    assert training_partitions(25_000_000, 7, alone=False) < 50
