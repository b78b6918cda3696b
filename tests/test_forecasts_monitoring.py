"""Daily series, baseline forecasters, backtests, features, split and windows against reference SQL."""

from __future__ import annotations

import pytest

from opsdecide.operators import forecast as fc
from opsdecide.plans import forecasts, forecasts_sql, monitoring, monitoring_sql, scores
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    ("daily_series", forecasts.daily_series, forecasts_sql.DAILY_SERIES_SQL),
    ("forecast_naive", forecasts.forecast_naive, forecasts_sql.FORECAST_NAIVE_SQL),
    ("forecast_seasonal_naive", forecasts.forecast_seasonal_naive, forecasts_sql.FORECAST_SEASONAL_NAIVE_SQL),
    ("forecast_moving_average", forecasts.forecast_moving_average, forecasts_sql.FORECAST_MOVING_AVERAGE_SQL),
    ("rolling_backtest", forecasts.rolling_backtest, forecasts_sql.ROLLING_BACKTEST_SQL),
    ("forecast_metrics", forecasts.forecast_metrics, forecasts_sql.FORECAST_METRICS_SQL),
    ("select_forecaster", forecasts.select_forecaster, forecasts_sql.SELECT_FORECASTER_SQL),
    ("demand_forecast", forecasts.demand_forecast, forecasts_sql.DEMAND_FORECAST_SQL),
    ("forecast_diagnostics", forecasts.forecast_diagnostics, forecasts_sql.FORECAST_DIAGNOSTICS_SQL),
    ("demand_pressure", scores.demand_pressure, forecasts_sql.DEMAND_PRESSURE_SQL),
    ("fill_missing", forecasts.fill_missing, forecasts_sql.FILL_MISSING_SQL),
    ("calendar_features", monitoring.calendar_features, monitoring_sql.CALENDAR_FEATURES_SQL),
    ("history_features", monitoring.history_features, monitoring_sql.HISTORY_FEATURES_SQL),
    ("temporal_split", monitoring.temporal_split, monitoring_sql.TEMPORAL_SPLIT_SQL),
    ("time_windows", monitoring.time_windows, monitoring_sql.TIME_WINDOWS_SQL),
    ("prevalence_drift", monitoring.prevalence_drift, monitoring_sql.PREVALENCE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck_views(data_dir), sql))


def test_gaps_take_the_last_known_value(spark):
    values = {"a": [None, 3.0, None, 0.0, None, None], "b": [None, None], "c": [1.0]}
    rows = [(key, day, y) for key, ys in values.items() for day, y in enumerate(ys)]
    out = fc.fill_missing(spark.createDataFrame(rows, "k string, ds int, y double"), ["k"]).orderBy("k", "ds").collect()
    assert [r.y for r in out] == [3.0, 3.0, 3.0, 0.0, 0.0, 0.0, None, None, 1.0]
    assert [r.filled for r in out] == [y is None for _, _, y in rows]


def test_every_series_has_its_own_horizon(spark):
    from pyspark.sql import functions as F
    rows = spark.sql("select k, date_add(date'2025-01-01', i) ds, double(i) y from values (1), (2), (3) t(k), (select explode(sequence(0, 9)) i)"
                     " where k = 1 or (k = 2 and i < 8) or (k = 3 and i < 3)")
    choice = spark.createDataFrame([(1, "naive"), (2, "seasonal_naive"), (3, "moving_average")], "k int, model string")
    out = fc.forecast_with(rows, ["k"], choice, F.datediff(F.lit("2025-01-11").cast("date"), "_last")).orderBy("k", "ds").collect()
    # The third series is too short for its model.
    assert [(r.k, r.ds.day, r.yhat) for r in out] == [(1, 11, 9.0), (2, 9, 1.0), (2, 10, 2.0), (2, 11, 3.0)]
    past = fc.forecast_with(rows, ["k"], choice, F.datediff(F.lit("2025-01-01").cast("date"), "_last"))
    assert past.count() == 0
