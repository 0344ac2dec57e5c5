"""Churn segments, ranges of remaining life and daily loads of impressions."""

import pytest
from tabloom.plans import churn_segments, rul_range
from tabloom.plans.churn import subscribers
from tabloom.sources import deliveries


def test_rules_quote_text_and_name_nulls(spark):
    labels = ["it's", "back\\slash", "plain"]
    rows = spark.createDataFrame([(v,) for v in [*labels, None]], "kind string")
    for codes in ({0}, {1, 3}, {3}, {0, 1, 2}):
        kept = {r.kind for r in rows.where(churn_segments.one_of("kind", labels, codes)).collect()}
        assert kept == {[*labels, None][i] for i in codes}


def test_ranges_hold_most_true_lives(spark, sf001):
    rows = rul_range.rul_prediction_range(spark, sf001).collect()
    known = [r for r in rows if r.lower is not None]
    assert len({r.id for r in rows}) == len(rows) and known
    assert all(0 <= r.lower <= r.upper for r in known)
    assert sum(r.lower <= r.truth <= r.upper for r in known) >= 0.5 * len(known)


def test_deliveries_add_each_impression_once(spark, tmp_path):
    path = str(tmp_path / "impressions")

    def load(day, *rows):
        return deliveries.add_delivery(spark.createDataFrame(rows, "id bigint, hour int, site string"), path, day)

    assert load(141021, (1, 14102100, "a"), (1, 14102100, "a"), (2, 14102123, None)) == (3, 2, 0, 2)
    first = {f.name for f in (tmp_path / "impressions" / "serving_day=141021").iterdir()}
    assert load(141022, (2, 14102123, None), (3, 14102205, "b"), (4, 99, "c")) == (3, 2, 1, 4)
    assert first == {f.name for f in (tmp_path / "impressions" / "serving_day=141021").iterdir()}
    assert load(141022, (2, 14102123, None), (3, 14102205, "b"), (4, 99, "c")) == (3, 0, 0, 4)
    assert load(141023) == (0, 0, 0, 4)
    stored = spark.read.parquet(path).select("id", "hour", "site").collect()
    assert sorted(map(tuple, stored)) == [(1, 14102100, "a"), (2, 14102123, None), (3, 14102205, "b"), (4, 99, "c")]


def test_large_deliveries_are_written_by_many_tasks():
    assert [deliveries._files_a_day(n) for n in (0, 1_000_000, 15_000_000)] == [1, 1, 15]
