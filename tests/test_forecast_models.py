"""Model-based forecasters reproduce a noiseless trend-plus-weekly-season series."""

from __future__ import annotations

import datetime as dt

import pytest

from opsdecide.operators import forecast as fc

SEASON = [3.0, 5.0, 4.0, 6.0, 2.0, -8.0, -12.0]


def _series(spark, n=420, slope=0.02):
    start = dt.date(2024, 1, 1)
    rows = [(k, start + dt.timedelta(days=t), 20.0 + k + slope * t + SEASON[t % 7])
            for k in (1, 2) for t in range(n)]
    return spark.createDataFrame(rows, "specialty_id int, ds date, y double")


def _truth(k, n, s, slope=0.02):
    t = n - 1 + s
    return 20.0 + k + slope * t + SEASON[t % 7]


# Holt-Winters recovers the series almost exactly; the trend-seasonal model
# is a ridge fit with yearly terms on little over a year, so it is held to 5%
# of the series' mean level (about 30).
@pytest.mark.parametrize("model,tol_abs,tol_rel", [("holt_winters", 0.5, 0.0), ("trend_seasonal", 0.0, 0.05)])
def test_noiseless_series_is_reproduced(spark, model, tol_abs, tol_rel):
    n = 420
    series = _series(spark, n)
    if model == "holt_winters":
        out = fc.forecast_holt_winters(series, ["specialty_id"], 14, 7)
    else:
        out = fc.forecast_trend_seasonal(series, ["specialty_id"], 14)
    rows = out.collect()
    assert len(rows) == 28
    last = dt.date(2024, 1, 1) + dt.timedelta(days=n - 1)
    for r in rows:
        s = (r.ds - last).days
        assert 1 <= s <= 14
        truth = _truth(r.specialty_id, n, s)
        level = 20.0 + r.specialty_id + 0.02 * (n - 1) / 2
        assert abs(r.yhat - truth) <= max(tol_abs, tol_rel * level), (model, r)
