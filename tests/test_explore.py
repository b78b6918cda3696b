"""Profiling and exploration jobs against reference SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from opsdecide.operators import profile as pf
from opsdecide.plans import explore, explore_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    ("profile_columns", explore.profile_columns, explore_sql.PROFILE_COLUMNS_SQL),
    ("compare_groups", explore.compare_groups, explore_sql.COMPARE_GROUPS_SQL),
    ("null_report", explore.null_report, explore_sql.NULL_REPORT_SQL),
    ("top_values", explore.top_values, explore_sql.TOP_VALUES_SQL),
    ("iqr_outliers", explore.iqr_outliers, explore_sql.IQR_OUTLIERS_SQL),
    ("zscore_outliers", explore.zscore_outliers, explore_sql.ZSCORE_OUTLIERS_SQL),
    ("frequency_table", explore.frequency_table, explore_sql.FREQUENCY_TABLE_SQL),
    ("profile_table_report", explore.profile_table_report, explore_sql.PROFILE_TABLE_REPORT_SQL),
    ("largest_deviations", explore.largest_deviations, explore_sql.LARGEST_DEVIATIONS_SQL),
    ("segment_means", explore.segment_means, explore_sql.SEGMENT_MEANS_SQL),
    ("worst_segment", explore.worst_segment, explore_sql.WORST_SEGMENT_SQL),
    ("drill_down", explore.drill_down, explore_sql.DRILL_DOWN_SQL),
    ("histogram", explore.histogram, explore_sql.HISTOGRAM_SQL),
    ("time_rollup", explore.time_rollup, explore_sql.TIME_ROLLUP_SQL),
    ("modal_rows", explore.modal_rows, explore_sql.MODAL_ROWS_SQL),
    ("top_pairs", explore.top_pairs, explore_sql.TOP_PAIRS_SQL),
    ("filter_options", explore.filter_options, explore_sql.FILTER_OPTIONS_SQL),
    ("typed_filter", explore.typed_filter, explore_sql.TYPED_FILTER_SQL),
    ("preview", explore.preview, explore_sql.PREVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck_views(data_dir), sql))


def test_fingerprint_ignores_order_but_counts_repeats(spark):
    rows = [("a", 1, None), ("b", 2, ""), ("a", 1, None)]
    df = spark.createDataFrame(rows, "k string, v int, t string")
    base = pf.table_fingerprint(df).collect()[0]
    shuffled = pf.table_fingerprint(df.repartition(3).orderBy(F.desc("k"))).collect()[0]
    assert base == shuffled
    fewer = pf.table_fingerprint(df.limit(2).union(spark.createDataFrame([("b", 2, "")], df.schema))).collect()[0]
    assert fewer.row_count == 3 and fewer.fingerprint != base.fingerprint
    null_vs_empty = pf.table_fingerprint(spark.createDataFrame(
        [("a", 1, ""), ("b", 2, ""), ("a", 1, None)], df.schema)).collect()[0]
    assert null_vs_empty.fingerprint != base.fingerprint


def test_seeded_preview_is_reproducible_and_exact(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/fact_appointment.parquet")
    a = pf.preview(raw, 50, ["appointment_id"], seed=7).collect()
    b = pf.preview(raw.repartition(5), 50, ["appointment_id"], seed=7).collect()
    assert len(a) == 50 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    small = pf.preview(raw.limit(10), 50, ["appointment_id"], seed=7)
    assert small.count() == 10


def test_infer_logical_types_on_text(spark):
    rows = [("1", "2024-01-05", f"id{i:04d}", "12.5", "red", "x" * (i % 7 + 1), None)
            for i in range(20)]
    rows[3] = ("0", "2024-02-01 10:00:00", "id0003", "n/a", "blue", "free text", None)
    df = spark.createDataFrame(rows, "flag string, when string, code string, amount string, colour string, "
                                     "note string, empty string")
    got = {r["column"]: r["logical_type"] for r in pf.infer_logical_types(df).collect()}
    assert got == {"flag": "boolean", "when": "datetime", "code": "id", "amount": "numeric",
                   "colour": "categorical", "note": "categorical", "empty": "text"}


def test_typed_filter_keeps_missing_values_in_ranges(spark):
    rows = [("1", 5.0, dt.datetime(2024, 6, 30, 23, 0)), ("2", None, None), (None, 1.0, None),
            ("3", 1.0, None), ("1", 11.0, None), ("1", 2.0, dt.datetime(2024, 7, 1, 0, 0))]
    df = spark.createDataFrame(rows, "reason string, x double, ts timestamp_ntz")
    specs = [{"column": "reason", "kind": "category", "values": ["1", "2"]},
             {"column": "x", "kind": "range", "lo": 0, "hi": 10},
             {"column": "ts", "kind": "date_range", "start": "2024-01-01", "end": "2024-06-30"},
             {"column": "missing", "kind": "range", "lo": 0, "hi": 1}]
    kept = sorted(r["reason"] + str(r["x"]) for r in pf.typed_filter(df, specs).collect())
    assert kept == ["15.0", "2None"]


def test_groups_are_compared_by_size_then_text(spark):
    rows = [("b", "x", 1.0)] * 12 + [("a", "x", 3.0)] * 12 + [("c", "x", 9.0)] * 9 + [(" b", None, None)] * 20 + [(None, "y", 5.0)] * 30
    df = spark.createDataFrame(rows, "k string, one string, m double")
    out = pf.compare_groups(df, ["k", "one"], ["m"]).collect()
    assert sorted(map(tuple, out)) == [("k", "m", " b", 20, None, "a", 12, 3.0, None),
                                       ("one", "m", "x", 33, 129 / 33, "y", 30, 5.0, 129 / 33 - 5.0)]


@pytest.mark.parametrize("values", [[5.0] * 1000 + [7.0, 1.0], [3.0], [2.0, 2.0, 1.0, 9.0, -0.0, 0.0], [float(i % 97) for i in range(3000)]])
def test_quantiles_of_repeated_values(spark, values):
    import numpy as np

    from opsdecide.functions.ranking import exact_quantiles
    df = spark.createDataFrame([(g, v) for g in ("a", None) for v in [*values, None, float("nan")]], "g string, v double")
    qs = [0.0, 0.1, 1 / 3, 0.5, 0.9, 1.0]
    out = {(r.g, r.q): r.quantile for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    assert out == pytest.approx({(g, q): float(np.quantile(values, q)) for g in ("a", None) for q in qs})
