"""Physical-plan checks: fact-sized inputs never meet in one task, and KPI jobs stay on the JVM."""

from __future__ import annotations

import re

import pytest

from opsdecide.plans import explore, kpis, monitoring, scores

JOBS = [kpis.daily_kpis, kpis.monthly_kpis_by_specialty, kpis.revenue_bridge, kpis.executive_kpis,
        kpis.unbilled_detail, scores.classification_metrics, scores.risk_deciles, scores.qini,
        monitoring.history_features, explore.null_report, explore.profile_table_report]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_single_task_window_and_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for line in plan.splitlines():
        # A window prints as "Window [exprs], [partition keys], [order]"; without
        # partition keys the middle list is missing and the window runs in one task.
        if re.search(r"\bWindow \[", line):
            assert line.count("], [") >= 2, line
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Exchange SinglePartition" not in plan or "HashAggregate(keys=[]" in plan


def test_scans_prune_columns(spark, sf0001):
    plan = _plan(explore.top_pairs(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<specialty_id:int,appointment_status_id:int>" in scan


def test_the_window_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    lines = [ln for ln in _plan(df).splitlines() if re.search(r"\bWindow \[", ln)]
    assert lines and all(ln.count("], [") < 2 for ln in lines)


def test_daily_kpis_reads_four_columns(spark, sf001):
    from opsdecide.plans import kpis
    plan = kpis.daily_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {
        "appointment_id", "appointment_status_id", "appointment_date", "updated_at"}
