import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabloom.operators.lifecycle import CountMismatch, pair_by_rank
from tabloom.plans import churn, engines, feed, flowers
from tests.oracle import assert_matches

CASES = [
    (churn.churn_clean, churn.CHURN_CLEAN_SQL),
    (churn.churn_index_by_frequency, churn.CHURN_INDEX_BY_FREQUENCY_SQL),
    (churn.churn_index_alphabetical, churn.CHURN_INDEX_ALPHABETICAL_SQL),
    (churn.churn_rate_by_dimension, churn.CHURN_RATE_BY_DIMENSION_SQL),
    (churn.monthly_churn_rate, churn.MONTHLY_CHURN_RATE_SQL),
    (flowers.flower_label_index, flowers.FLOWER_LABEL_INDEX_SQL),
    (flowers.flower_rule_accuracy, flowers.FLOWER_RULE_ACCURACY_SQL),
    (flowers.flower_rule_confusion_matrix, flowers.FLOWER_RULE_CONFUSION_MATRIX_SQL),
    (flowers.flower_rule_report, flowers.FLOWER_RULE_REPORT_SQL),
    (flowers.flower_summary_by_class, flowers.FLOWER_SUMMARY_BY_CLASS_SQL),
    (engines.engine_max_cycle, engines.ENGINE_MAX_CYCLE_SQL),
    (engines.rul_label, engines.RUL_LABEL_SQL),
    (engines.engine_last_cycle, engines.ENGINE_LAST_CYCLE_SQL),
    (engines.rul_truth_pairing, engines.RUL_TRUTH_PAIRING_SQL),
    (engines.rul_formula_features, engines.RUL_FORMULA_FEATURES_SQL),
    (engines.rul_baseline_rmse, engines.RUL_BASELINE_RMSE_SQL),
    (engines.engine_sensor_profile, engines.ENGINE_SENSOR_PROFILE_SQL),
    (engines.longest_running_engines, engines.LONGEST_RUNNING_ENGINES_SQL),
    (feed.feed_file_audit, feed.FEED_FILE_AUDIT_SQL),
    (engines.engine_degradation_rate, engines.ENGINE_DEGRADATION_RATE_SQL),
    (churn.churn_tenure_curve, churn.CHURN_TENURE_CURVE_SQL),
    (engines.engine_cycle_gaps, engines.ENGINE_CYCLE_GAPS_SQL),
    (engines.engine_sensor_correlation, engines.ENGINE_SENSOR_CORRELATION_SQL),
    (churn.churn_cohort_retention, churn.CHURN_COHORT_RETENTION_SQL),
    (churn.churn_reason_profile, churn.CHURN_REASON_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_queries_match_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, tables_dir), tables_dir, sql)


def test_column_roles(spark, sf001):
    rows = {r.column_name: r for r in churn.churn_column_roles(spark, sf001).collect()}
    assert len(rows) == 14
    assert rows["churn"].role == "label" and rows["churn"].slot is None
    assert rows["customerid"].role == "excluded" and rows["customerid"].data_type == "bigint"
    assert rows["paperless"].slot == 0 and rows["late_payments"].slot == 7
    assert rows["area"].role == "categorical" and rows["area"].slot == 8
    assert rows["payment_method"].slot == 11


def test_churn_split_is_by_customer(spark, sf001):
    sides = churn.churn_split(spark, sf001)
    n = sides.count()
    assert sides.select("customerid").distinct().count() == n
    share = sides.where(F.col("side") == "test").count() / n
    assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_split_sizes_and_rows(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    split = churn.churn_exact_split(spark, tables_dir)
    cleaned = churn.churn_clean(spark, tables_dir)
    n = cleaned.count()
    assert split.where(F.col("side") == "test").count() == math.ceil(0.3 * n)
    assert Counter(map(tuple, split.drop("side").collect())) == Counter(map(tuple, cleaned.collect()))


def test_exact_split_ignores_partitioning(spark, sf001):
    from tabloom.operators.split import exact_split
    cleaned = churn.churn_clean(spark, sf001)
    a = exact_split(cleaned.coalesce(1), 0.3, 42).collect()
    b = exact_split(cleaned.repartition(7), 0.3, 42, rows_per_bucket=100).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_exact_split_cut_inside_repeated_rows(spark):
    # made-up rows: one value repeated many times so the cut falls inside it
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 3 + [(None,)] * 4, "v int")
    split = exact_split_of(df)
    assert split.where(F.col("side") == "test").count() == math.ceil(0.3 * 57)
    assert Counter(map(tuple, split.drop("side").collect())) == Counter(map(tuple, df.collect()))


def exact_split_of(df):
    from tabloom.operators.split import exact_split
    return exact_split(df, 0.3, 42, buckets=4, rows_per_bucket=1)


def test_pairing_fails_on_count_mismatch(spark, sf001):
    truth = engines.truth(spark, sf001).where(F.col("line") > 1)
    with pytest.raises(CountMismatch):
        pair_by_rank(engines.recent(spark, sf001).select("id"), truth)


def test_pairing_ignores_layout(spark, sf001):
    a = engines.rul_truth_pairing(spark, sf001).collect()
    recent = engines.recent(spark, sf001).repartition(11).select("id")
    b = pair_by_rank(recent, engines.truth(spark, sf001).repartition(3)).collect()
    assert sorted(a) == sorted(r for r in b)


def test_quantiles_are_within_rank_bound(spark, sf001):
    import numpy as np
    got = engines.sensor_approx_quantiles(spark, sf001).collect()
    assert len(got) == 20
    hist = engines.history(spark, sf001).toPandas()
    for r in got:
        vals = np.sort(hist[r.sensor].dropna().astype("float32").to_numpy())
        n = len(vals)
        ranks = np.nonzero(vals == np.float32(r.value))[0] + 1
        assert len(ranks) and min(abs(ranks - r.probability * n)) <= 0.01 * n
