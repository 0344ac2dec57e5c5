"""Physical-plan checks: column pruning, filter pushdown, and no global
single-partition window on data-sized inputs."""
from tabloom.plans import clicks, engines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_query_reads_two_columns(spark, sf001):
    plan = plan_text(clicks.ctr_by_banner_position(spark, sf001))
    assert "ReadSchema: struct<click:int,banner_pos:int>" in plan


def test_null_id_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(engines.engine_last_cycle(spark, sf001))
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert "s1:" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_devices_has_no_global_sort(spark, sf001):
    plan = plan_text(clicks.top_devices(spark, sf001))
    assert "TakeOrderedAndProject" in plan
