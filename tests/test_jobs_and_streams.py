"""Streams of silences and quarantined lines, churn warnings and training partitions."""

from datetime import timedelta

from pyspark.sql import functions as F

from tabloom.operators.models import spread_for_training
from tabloom.plans import churn, churn_warning
from tabloom.streaming import intake, silence


def plain_silences(rows, hours=3):
    """Silences of each engine by walking over its sorted arrivals."""
    latest, found = max(r.arrived_at for r in rows), set()
    for engine in {r.id for r in rows}:
        own = sorted((r.arrived_at, r.cycle) for r in rows if r.id == engine)
        times = sorted({t for t, _ in own})
        for now, following in zip(times, [*times[1:], None]):
            if (following or latest) - now > timedelta(hours=hours):
                found.add((engine, now, following, max(c for t, c in own if t <= now)))
    return found


def test_silences_for_any_batch_size(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet")
    expected = plain_silences(feed.select("id", "cycle", "arrived_at").collect())
    for day in feed.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect():
        feed.where(F.to_date("arrived_at") == day.d).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
    for files in (3, None):
        found = silence.silence_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/out{files}",
                                       f"{tmp_path}/check{files}", max_files_per_trigger=files).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_malformed_lines_are_set_aside_once(spark, tmp_path):
    """The lines are made up for the test."""
    good = " ".join(["7", "3", *["1.5"] * 24]) + "  "
    gap = good.replace("1.5", "", 1)
    lines = [good, good, gap, good[:-1], good + " 0", good.replace("1.5", "NaN", 1),
             good.replace("7", "7.5", 1), good.replace("7", "9" * 30, 1), ""]
    places = [f"{tmp_path}/{name}" for name in ("feed", "out", "check")]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(places[0])
    for turn in (1, 2):  # a restart finds nothing new, then one more file
        readings, quarantine = intake.take_in(spark, *places)
        assert readings.count() == 2 + turn
        assert sorted((r.reason, r.line) for r in quarantine.collect()) == sorted(
            [("field_count", x) for x in (lines[3], lines[4], "")] + [("bad_number", x) for x in lines[5:8]])
        spark.createDataFrame([(good,)], "value string").coalesce(1).write.mode("append").text(places[0])
    report = intake.intake_report(readings, quarantine).where("reason is null").collect()
    assert {(r.id, r.cycle, r.s9) for r in report} == {(7, 3, 1.5)}


def test_later_rows_do_not_change_warnings(spark, sf001):
    rows = churn.subscribers(spark, sf001)
    full = churn_warning.churn_next_month(spark, sf001).collect()
    cut = churn_warning.warn(rows.where("not (year = 2026 and month >= 6)"), 2026, 6).collect()
    may = {r.customerid: r.probability for r in full if r.month == 5}
    assert may and may == {r.customerid: r.probability for r in cut}
    assert all(r.left is None for r in full if r.month == 6)
    leavers = {r.customerid for r in rows.where("year = 2026 and month = 6 and churn = 1").collect()}
    assert all(r.left == (r.customerid in leavers) for r in full if r.month == 5 and r.left is not None)


def test_partitions_follow_the_data_not_the_session(spark):
    rows = spark.range(4000).selectExpr("id", "id * 2 AS a", "id * 3 AS b")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = set()
    for partitions in ("3", "200"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        counts.add(spread_for_training(rows).rdd.getNumPartitions())
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts == {1}
