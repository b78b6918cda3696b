"""Scored-dataset validation, prevalence matching and intervention-plan uncertainty."""

from __future__ import annotations

import math

import pytest

from opsdecide.operators import policy, validation
from opsdecide.plans import validation as jobs
from opsdecide.plans import validation_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_validate_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_rows(jobs.validate_scored_dataset(spark, data_dir)),
                duck_rows(duck_views(data_dir), validation_sql.VALIDATE_SCORED_DATASET_SQL))


def test_match_prevalence_reaches_target_by_brute_force(spark, sf001):
    got = jobs.match_prevalence(spark, sf001).collect()[0]
    assert abs(got["achieved"] - 0.13) <= 1e-4 and -8 <= got["shift"] <= 4 and got["iterations"] >= 1


def test_match_prevalence_on_known_logits(spark):
    zs = [(-3.0 + 6.0 * i / 999,) for i in range(1000)]
    df = spark.createDataFrame(zs, "z double")
    got = validation.match_prevalence(df, target=0.3).collect()[0]

    def mean(s):
        return sum(min(max(1 / (1 + math.exp(-(z + s))), 0.02), 0.85) for (z,) in zs) / len(zs)
    assert abs(mean(got["shift"]) - 0.3) <= 1e-4
    with pytest.raises(ValueError):
        validation.match_prevalence(df, target=0.95)


def test_impact_intervals_are_ordered_and_reproducible(spark, sf001):
    a = {r["metric"]: r for r in jobs.impact_intervals(spark, sf001).collect()}
    b = {r["metric"]: r for r in jobs.impact_intervals(spark, sf001).collect()}
    assert a == b
    for m in ("slots", "revenue", "cost", "net"):
        assert a[m]["p05"] <= a[m]["mean"] <= a[m]["p95"]
    assert a["no_shows_after"]["mean"] <= a["no_shows_before"]["mean"]


def test_zero_effect_recovers_nothing_with_shared_draws(spark):
    recs = spark.createDataFrame([(f"a{i}", 0.5, "reminder", 0.0, 1.0, 10.0, 100.0) for i in range(20)],
                                 "appointment_id string, risk double, action string, effectiveness double, "
                                 "uptake double, cost double, revenue double")
    got = {r["metric"]: r for r in policy.impact_intervals(recs, replicates=50, effect_sd=0.0).collect()}
    assert got["slots"]["mean"] == 0.0 and got["cost"]["mean"] == 200.0
