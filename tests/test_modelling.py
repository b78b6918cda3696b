"""Modelling jobs: reference SQL where it exists, laws for fitted models."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opsdecide.operators import evaluation as ev
from opsdecide.plans import modelling, modelling_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["linear_attributions", "attribution_summary", "cluster_stability"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(modelling_sql, name.upper() + "_SQL")
    assert_same(spark_rows(getattr(modelling, name)(spark, data_dir)), duck_rows(duck_views(data_dir), sql))


def _ari_brute(a, b):
    n = len(a)
    agree = sum(1 for i, j in itertools.combinations(range(n), 2) if (a[i] == a[j]) == (b[i] == b[j]))
    cont = {}
    for x, y in zip(a, b):
        cont[(x, y)] = cont.get((x, y), 0) + 1
    sij = sum(math.comb(v, 2) for v in cont.values())
    sa = sum(math.comb(a.count(x), 2) for x in set(a))
    sb = sum(math.comb(b.count(y), 2) for y in set(b))
    exp = sa * sb / math.comb(n, 2)
    den = 0.5 * (sa + sb) - exp
    assert agree >= 0
    return 1.0 if den == 0 else (sij - exp) / den


def test_no_show_training_writes_artefacts_and_ranks_above_chance(spark, sf001):
    out = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    paths = modelling.train_no_show(spark, sf001, out)
    hold = spark.read.parquet(paths["holdout"])
    assert hold.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    auc = {r["model"]: r["auc"] for r in ev.classification_metrics(hold).collect()}
    assert auc["logistic"] > 0.55 and auc["forest"] > 0.55
    for fam in ("logistic", "forest"):
        assert os.path.isdir(os.path.join(paths["models"], fam))
    assert spark.read.parquet(paths["importances"]).count() == 25
    assert spark.read.parquet(paths["selection"]).collect()[0]["model"] == "forest"
    assert {r["split"] for r in spark.read.parquet(paths["split_summary"]).collect()} == {"train", "test"}


def test_uplift_is_p0_minus_p1_with_one_selected_family(spark, sf0001):
    out = tempfile.mkdtemp(prefix="uplift-", dir="/tmp")
    paths = modelling.train_uplift(spark, sf0001, out)
    pred = spark.read.parquet(paths["predictions"])
    assert pred.filter(F.abs(F.col("uplift") - (F.col("p0") - F.col("p1"))) > 0).count() == 0
    assert spark.read.parquet(paths["selection"]).count() == 1
    assert len(os.listdir(paths["models"])) == 4


def test_segments_cover_all_rows(spark, sf0001):
    seg = modelling.patient_segmentation(spark, sf0001, tempfile.mkdtemp(prefix="seg-", dir="/tmp")).collect()
    n = modelling.model_rows(modelling.MartInputs(spark, sf0001)).count()
    assert 2 <= len(seg) <= 5
    assert sum(r["size"] for r in seg) == n
    assert abs(sum(r["share"] for r in seg) - 1.0) < 1e-9


def test_seed_stability_laws(spark, sf0001):
    rows = {(r["model"], r["metric"]): r for r in modelling.seed_stability(spark, sf0001, seeds=(41, 42)).collect()}
    for r in rows.values():
        assert r["min"] - 1e-12 <= r["mean"] <= r["max"] + 1e-12 and r["std"] >= 0
    assert rows[("logistic", "auc")]["std"] < 1e-6


def test_segments_keep_their_numbers_over_the_windows(spark, sf0001):
    rows = modelling.segment_share_drift(spark, sf0001).collect()
    by_window = {w: [r for r in rows if r.window == w] for w in {r.window for r in rows}}
    assert set(by_window) == {1, 2}
    base = {r.segment: r.baseline_share for r in by_window[1]}
    assert 2 <= len(base) <= 5 and sum(base.values()) == pytest.approx(1)
    for part in by_window.values():
        assert {r.segment: r.baseline_share for r in part} == base
        assert sum(r.share for r in part) == pytest.approx(1)
        assert all(r.total_shift == pytest.approx(sum(abs(x.change) for x in part)) for r in part)
