"""Score evaluation, uplift and policy jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from opsdecide.plans import scores, scores_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    ("classification_metrics", scores.classification_metrics, scores_sql.CLASSIFICATION_METRICS_SQL),
    ("confusion_counts", scores.confusion_counts, scores_sql.CONFUSION_COUNTS_SQL),
    ("top_fraction_capture", scores.top_fraction_capture, scores_sql.TOP_FRACTION_CAPTURE_SQL),
    ("risk_deciles", scores.risk_deciles, scores_sql.RISK_DECILES_SQL),
    ("calibration_curve", scores.calibration_curve, scores_sql.CALIBRATION_CURVE_SQL),
    ("segment_errors", scores.segment_errors, scores_sql.SEGMENT_ERRORS_SQL),
    ("spearman", scores.spearman, scores_sql.SPEARMAN_SQL),
    ("risk_bands", scores.risk_bands, scores_sql.RISK_BANDS_SQL),
    ("qini", scores.qini, scores_sql.QINI_SQL),
    ("uplift_deciles", scores.uplift_deciles, scores_sql.UPLIFT_DECILES_SQL),
    ("policy_value_curve", scores.policy_value_curve, scores_sql.POLICY_VALUE_CURVE_SQL),
    ("treatment_effects", scores.treatment_effects, scores_sql.TREATMENT_EFFECTS_SQL),
    ("covariate_balance", scores.covariate_balance, scores_sql.COVARIATE_BALANCE_SQL),
    ("threshold_sweep", scores.threshold_sweep, scores_sql.THRESHOLD_SWEEP_SQL),
    ("best_threshold", scores.best_threshold, scores_sql.BEST_THRESHOLD_SQL),
    ("decision_frame", scores.decision_frame, scores_sql.DECISION_FRAME_SQL),
    ("compare_policies", scores.compare_policies, scores_sql.COMPARE_POLICIES_SQL),
    ("policy_sensitivity_grid", scores.policy_sensitivity_grid, scores_sql.POLICY_SENSITIVITY_GRID_SQL),
    ("intervention_plan", scores.intervention_plan, scores_sql.INTERVENTION_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck_views(data_dir), sql))


def test_policy_frontiers_match_a_scan_of_the_grid(spark, sf001):
    from opsdecide.operators import policy
    from opsdecide.plans import scores as jobs
    cells = policy.policy_sensitivity_grid(jobs._frame(spark, sf001)).collect()
    axes = ["capacity", "benefit", "cost", "quality"]
    winner = {tuple(float(r[a]) for a in axes): r["winner"] for r in cells}
    expected = set()
    for i, axis in enumerate(axes):
        values = sorted({k[i] for k in winner})
        for k, w in winner.items():
            pos = values.index(k[i])
            if pos == 0:
                continue
            prev = k[:i] + (values[pos - 1],) + k[i + 1:]
            if winner[prev] != w:
                fixed = tuple(None if j == i else k[j] for j in range(4))
                expected.add((axis, *fixed, values[pos - 1], k[i], winner[prev], w))
    got = {tuple(r) for r in policy.policy_frontiers(spark.createDataFrame(cells)).collect()}
    assert got == expected


def test_consensus_counts_ties_for_the_earliest_batch(spark):
    """Winners and regrets of one cell over four batches, made up for the test."""
    from opsdecide.operators import policy
    grid = spark.createDataFrame(
        [(m, c, 5.0, 0.2, 0.0, w, *regrets) for m, c, w, regrets in [
            (1, 10, "uplift", (4.0, 2.0, 0.0, 1.0)), (2, 10, "risk", (2.0, 0.0, 2.0, 1.0)), (3, 10, "risk", (2.0, 0.0, 2.0, 3.0)),
            (4, 10, "uplift", (0.0, 2.0, 0.0, 3.0)), (1, 30, "none", (0.0,) * 4), (2, 30, "none", (0.0,) * 4)]],
        "month int, capacity int, benefit double, cost double, quality double, winner string, regret_none double,"
        " regret_risk double, regret_uplift double, regret_net_value double")
    rows = {r.capacity: tuple(r)[4:] for r in policy.policy_consensus(grid, "month").collect()}
    assert rows == {10: (4, "uplift", 0.5, False, 2.0, 1.0, 1.0, 2.0), 30: (2, "none", 1.0, True, 0.0, 0.0, 0.0, 0.0)}


def test_consensus_over_the_grids_of_single_months(spark, sf001):
    from collections import Counter

    from opsdecide.operators import policy
    frame = scores.decision_frame(spark, sf001)
    months = {r.appointment_id: r.appointment_date.replace(day=1)
              for r in scores.MartInputs(spark, sf001).current().collect()}
    rows = frame.collect()
    wins = {}
    for month in sorted({months[r.appointment_id] for r in rows if r.appointment_id in months}):
        batch = spark.createDataFrame([r for r in rows if months.get(r.appointment_id) == month], frame.schema)
        for c in policy.policy_sensitivity_grid(batch).collect():
            wins.setdefault(tuple(c)[:4], []).append(c)
    out = scores.policy_consensus(spark, sf001).collect()
    assert len(out) == len(wins) == 240
    for r in out:
        cells = wins[tuple(r)[:4]]
        votes = Counter(c.winner for c in cells)
        assert r.winner == max(votes, key=votes.get)   # of equals, the first one seen
        assert (r.batches, r.agreement, r.stable) == (len(cells), votes[r.winner] / len(cells), len(votes) == 1)
        assert r.regret_risk == pytest.approx(sum(c.regret_risk for c in cells) / len(cells), abs=1e-9)
