"""Queries on engines in service and on past clicks against SQL and small cases."""

import pytest

from tabloom.plans import click_history, fleet
from tests.oracle import assert_matches

CASES = [(click_history.impression_click_history, click_history.IMPRESSION_CLICK_HISTORY_SQL),
         (fleet.sensor_drift_report, fleet.SENSOR_DRIFT_REPORT_SQL),
         (fleet.engine_survival_curve, fleet.ENGINE_SURVIVAL_CURVE_SQL),
         (fleet.engine_trend_features, fleet.ENGINE_TREND_FEATURES_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_queries_match_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, tables_dir), tables_dir, sql)


def test_survival_goes_on_after_all_have_failed(spark):
    failed = spark.createDataFrame([(1, 5), (2, 9), (2, 3), (None, 50)], "id int, cycle int")
    running = spark.createDataFrame([(1, 7)], "id int, cycle int")
    rows = fleet.survival(failed, [running]).orderBy("cycle").collect()
    assert [(r.cycle, r.failures, r.at_risk) for r in rows] == [(5, 1, 3), (9, 1, 1)]
    assert rows[0].survival == pytest.approx(2 / 3) and rows[1].survival == 0


def test_drift_of_equal_and_missing_values(spark):
    one = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    more = one.unionAll(one)
    same, none = fleet.drift(one, more, ["a", "b"]).orderBy("column_name").collect()
    assert (same.distance, same.outside_share, same.live_values) == (0, 0, 4)
    assert (none.distance, none.outside_share, none.training_values) == (None, None, 0)


def test_service_list(spark, sf0001):
    rows = fleet.engine_service_list(spark, sf0001).orderBy("service_rank").collect()
    assert [r.service_rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == spark.read.parquet(f"{sf0001}/sensor_feed.parquet").select("id").distinct().count()
    known = [(r.prediction, r.id) for r in rows if r.prediction is not None]
    assert known == sorted(known) and all(r.prediction is None for r in rows[len(known):])
