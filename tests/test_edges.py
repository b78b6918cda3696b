"""Cases at the edge of the sources, the merge and the backtest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsdecide.functions.ranking import running_totals
from opsdecide.operators import forecast, profile, text
from opsdecide.operators.evaluation import latest_scores
from opsdecide.sources.delimited import read_delimited


def test_accent_far_down_a_latin1_file(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(("id;name\n" + "1;Ana\n" * 400 + "2;José\n").encode("latin-1"))
    assert read_delimited(spark, str(path)).where("id = 2").first()["name"] == "José"


def test_no_fold_for_a_short_series(spark):
    days = spark.createDataFrame([(1, dt.date(2025, 1, 1) + dt.timedelta(i), float(i % 7)) for i in range(30)],
                                 "s int, ds date, y double")
    assert forecast.rolling_backtest(days, ["s"]).count() == 0


def test_fingerprint_sees_a_microsecond(spark):
    prints = {profile.table_fingerprint(spark.sql(f"select timestamp_ntz'2025-01-01 00:00:00.00000{i}' t")).first()[1]
              for i in range(3)}
    assert len(prints) == 3


def test_equal_distances_go_to_the_smaller_ids(spark):
    chunks = spark.range(200).select(F.format_string("c%03d", "id").alias("chunk_id"), F.array(F.lit(1.0)).alias("vector"))
    queries = spark.createDataFrame([("q", [0.0])], "query_id string, vector array<double>")
    found = text.nearest_chunks(queries, chunks, 5, block_rows=30).orderBy("rank").collect()
    assert [r.chunk_id for r in found] == [f"c00{i}" for i in range(5)]


@pytest.mark.parametrize("rows", [1, 30, 5000])
def test_running_totals_equal_a_plain_sum(spark, rows):
    table = spark.range(rows).selectExpr("id", "id % 3 g", "id * 7 % 11 v")
    got = running_totals(table, ["g"], [("v", True), ("id", True)], ["v"]).collect()
    seen = {}
    for r in sorted(got, key=lambda r: (r.g, r.v, r.id)):
        n, total = seen.get(r.g, (0, 0))
        seen[r.g] = (n + 1, total + r.v)
        assert (r["rank"], r.cum_v) == seen[r.g]


def test_latest_score_may_lack_a_probability(spark):
    scores = spark.createDataFrame([("a", "forest", None, dt.datetime(2025, 1, 1))],
                                   "appointment_id string, model string, p_no_show double, scored_at timestamp")
    assert latest_scores(scores, ["forest"], require=()).count() == 1


def test_a_newer_incomplete_score_hides_the_older_one(spark):
    scores = spark.createDataFrame(
        [("a", "forest", 0.5, dt.datetime(2025, 1, 1)), ("a", "forest", None, dt.datetime(2025, 1, 2)),
         ("b", "forest", 0.5, dt.datetime(2025, 1, 1)), ("b", "forest", 0.7, dt.datetime(2025, 1, 1))],
        "appointment_id string, model string, p_no_show double, scored_at timestamp")
    assert [(r.appointment_id, r.p_no_show) for r in latest_scores(scores).collect()] == [("b", 0.7)]
