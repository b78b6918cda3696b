"""Scoring rows: prepared once for fitting and scoring, with unknown histories filled."""

from __future__ import annotations

from pyspark.sql import functions as F

from opsdecide.operators import features as ft
from opsdecide.plans import modelling
from opsdecide.plans.context import MartInputs


def test_scoring_features_are_written_once_and_hold_the_modelling_rows(spark, odd):
    m = MartInputs(spark, odd)
    feats = modelling.appointment_features(m)
    assert not [f for f in feats.inputFiles() if odd in f]
    assert feats.select("appointment_id").distinct().count() == m.appointments.filter("appointment_id IS NOT NULL").count()
    columns = ["appointment_id", "appointment_date", *modelling.SPEC.categorical, *modelling.SPEC.numeric, "y"]
    got, want = feats.filter("eligible").select(columns), modelling.model_rows(m).select(columns)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_all_features_of_an_unknown_history_take_their_means(spark):
    names = list(ft.HISTORY_COLUMNS)
    rows = spark.createDataFrame([(0, 0, 0.0, 4, 1, 0.25), (2, 1, 0.5, 0, 0, 0.0)],
                                 "a int, b int, c double, d int, e int, f double").toDF(*names)
    means = spark.range(1).select(*[F.lit(float(i + 10)).alias(f"_m_{c}") for i, c in enumerate(names)])
    got = {tuple(r) for r in modelling.fill_history(rows, means).select(names).collect()}
    assert got == {(10.0, 11.0, 12.0, 4.0, 1.0, 0.25), (2.0, 1.0, 0.5, 13.0, 14.0, 15.0)}
