import pytest
from pyspark.sql import functions as F

from tabloom.plans import click_history, clicks
from tests.oracle import assert_matches

CASES = [
    (clicks.impressions_hour_of_day, clicks.IMPRESSIONS_HOUR_OF_DAY_SQL),
    (clicks.ctr_by_banner_position, clicks.CTR_BY_BANNER_POSITION_SQL),
    (clicks.ctr_by_hour_of_day, clicks.CTR_BY_HOUR_OF_DAY_SQL),
    (clicks.impressions_distinct_profile, clicks.IMPRESSIONS_DISTINCT_PROFILE_SQL),
    (clicks.low_cardinality_columns, clicks.LOW_CARDINALITY_COLUMNS_SQL),
    (clicks.click_feature_index, clicks.CLICK_FEATURE_INDEX_SQL),
    (clicks.click_rate_by_dimension, clicks.CLICK_RATE_BY_DIMENSION_SQL),
    (clicks.click_univariate_auc, clicks.CLICK_UNIVARIATE_AUC_SQL),
    (clicks.impressions_dedup, clicks.IMPRESSIONS_DEDUP_SQL),
    (clicks.impressions_quality_report, clicks.IMPRESSIONS_QUALITY_REPORT_SQL),
    (clicks.top_devices, clicks.TOP_DEVICES_SQL),
    (clicks.click_daily_summary, clicks.CLICK_DAILY_SUMMARY_SQL),
    (clicks.click_rate_by_position_and_hour, clicks.CLICK_RATE_BY_POSITION_AND_HOUR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_click_queries_match_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(query(spark, tables_dir), tables_dir, sql)


def test_hour_of_day_edge_cases(spark):
    from tabloom.functions import hour_of_day, is_valid_hour
    df = spark.createDataFrame([(14102109,), (1410,), (None,), (2605091,), (-1234567,)], "hour int")
    got = df.select(hour_of_day("hour").alias("hr"), is_valid_hour("hour").alias("ok")).collect()
    assert [r.hr for r in got] == [9, None, None, 1, 67]
    assert [r.ok for r in got] == [True, False, False, False, False]


def test_split_ignores_partitioning(spark, sf001):
    a = clicks.impressions_split(spark, sf001)
    df = clicks.impressions(spark, sf001).repartition(13)
    from tabloom.operators.split import keyed_sides
    b = keyed_sides(df, ["id"], 0.3, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    share = a.where(F.col("side") == "test").count() / n
    assert abs(share - 0.3) <= 4 * (0.21 / n) ** 0.5


def test_approx_profile_within_bound(spark, sf001):
    exact = {r.column_name: r.distinct_count
             for r in clicks.impressions_distinct_profile(spark, sf001).collect()}
    approx = clicks.impressions_approx_distinct_profile(spark, sf001).collect()
    assert len(approx) == 24
    for r in approx:
        assert abs(r.approx_distinct - exact[r.column_name]) <= max(2, 0.05 * exact[r.column_name])


def test_column_without_values_keeps_its_row(spark, sf0001, tmp_path):
    df = clicks.impressions(spark, sf0001).withColumn("C20", F.lit(None).cast("int"))
    df.write.parquet(str(tmp_path / "ad_impressions.parquet"))
    got = {r.column_name: r for r in clicks.click_univariate_auc(spark, str(tmp_path)).collect()}
    assert sorted(got) == sorted(clicks.SCORE_COLUMNS)
    assert tuple(got["C20"]) == ("C20", 0, 0, None)


def test_profiles_hold_no_whole_rows(spark, sf0001):
    """Tasks that look for distinct values or repeated rows hold short keys only."""
    df = clicks.impressions(spark, sf0001)
    for query in (clicks.impressions_distinct_profile, clicks.impressions_quality_report):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        keys = [part.split("]")[0].split(", ") for part in plan.split("keys=[")[1:]]
        assert max(map(len, keys)) == 2 < len(df.columns)


def test_click_history_drops_repeats_in_one_shuffle(spark, sf0001):
    result = click_history.impression_click_history(spark, sf0001)
    assert result.count() == clicks.impressions(spark, sf0001).select("id").distinct().count()
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial")[0]
    assert plan.count("ReusedExchange") >= len(click_history.TRACKED)
