"""Daily demand series, baseline forecasters, rolling backtests and error metrics.

All operators handle many series at once, keyed by ``keys``.  A series has
one row per day, so its length is bounded by the calendar span rather than by
the data volume; per-series windows are therefore cheap at any scale.
Backtest folds and horizons are generated as rows and equi-joined to the
series on the day index, so the job count does not grow with the folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASELINES = ("naive", "seasonal_naive", "moving_average")


def daily_series(df: DataFrame, date: str = "appointment_date", keys: Sequence[str] = ("specialty_id",)) -> DataFrame:
    """Row count per key and day, with every day between a key's first and last date (0 when empty)."""
    keys = list(keys)
    counts = df.groupBy(*keys, F.col(date).alias("ds")).agg(F.count(F.lit(1)).cast("double").alias("y"))
    span = counts.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    days = span.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("ds"))
    return (days.join(counts, [*keys, "ds"], "left")
            .select(*keys, "ds", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")))


def daily_means(df: DataFrame, value: str, date: str, keys: Sequence[str] = ("specialty_id",)) -> DataFrame:
    """Mean ``value`` per key and day, for every day of the whole table's span; NULL on days without rows."""
    keys = list(keys)
    means = df.groupBy(*keys, F.col(date).alias("ds")).agg(F.avg(F.col(value).cast("double")).alias("y"))
    span = df.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = span.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("ds"))
    return means.select(*keys).distinct().crossJoin(F.broadcast(days)).join(means, [*keys, "ds"], "left")


def fill_missing(series: DataFrame, keys: Sequence[str], value: str = "y", ds: str = "ds") -> DataFrame:
    """Missing values take the last known one of their series, those before the first known one take that.

    ``filled`` marks them.  A series without any value stays NULL.
    """
    keys = list(keys)
    series = series.withColumn("filled", F.col(value).isNull())
    fw = Window.partitionBy(*keys).orderBy(ds).rowsBetween(Window.unboundedPreceding, 0)
    bw = Window.partitionBy(*keys).orderBy(F.col(ds).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn(value, F.coalesce(F.last(value, ignorenulls=True).over(fw),
                                               F.last(value, ignorenulls=True).over(bw)))


def indexed(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the 0-based day index ``i`` and the series length ``n`` (series are gap-free)."""
    keys = list(keys)
    span = series.groupBy(*keys).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    return (series.join(span, keys, "inner")
            .withColumn("i", F.datediff("ds", "_first"))
            .withColumn("n", F.datediff("_last", "_first") + 1)
            .drop("_last"))


def _steps(h: int | Column) -> Column:
    """Steps 1..h, none if h is NULL or below 1; a column gives every series its own horizon."""
    h = h if isinstance(h, Column) else F.lit(h)
    return F.explode(F.when(h >= 1, F.sequence(F.lit(1), h))).alias("step")


def forecast_naive(series: DataFrame, keys: Sequence[str], h: int | Column = 14) -> DataFrame:
    """Repeat the last value for steps 1..h."""
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max_by("y", "ds").alias("yhat"), F.max("ds").alias("_last"))
    return last.select(*keys, "_last", "yhat", _steps(h)).select(
        *keys, F.date_add("_last", F.col("step")).alias("ds"), "step", "yhat")


def forecast_seasonal_naive(series: DataFrame, keys: Sequence[str], h: int | Column = 14, m: int = 7) -> DataFrame:
    """Step s takes element (s - 1) mod m of the last m values (oldest first); needs m points."""
    keys = list(keys)
    ix = indexed(series, keys).filter(F.col("n") >= m)
    last_m = ix.filter(F.col("i") >= F.col("n") - m).withColumn("_j", F.col("i") - (F.col("n") - m))
    heads = ix.groupBy(*keys).agg(F.max("ds").alias("_last"))
    steps = heads.select(*keys, "_last", _steps(h)).withColumn("_j", (F.col("step") - 1) % m)
    return (steps.join(last_m.select(*keys, "_j", F.col("y").alias("yhat")), [*keys, "_j"], "inner")
            .select(*keys, F.date_add("_last", F.col("step")).alias("ds"), "step", "yhat"))


def forecast_moving_average(series: DataFrame, keys: Sequence[str], h: int | Column = 14, w: int = 7) -> DataFrame:
    """Flat mean of the last w values for every step; needs w points."""
    keys = list(keys)
    ix = indexed(series, keys).filter(F.col("n") >= w)
    mean = (ix.filter(F.col("i") >= F.col("n") - w).groupBy(*keys)
            .agg(F.avg("y").alias("yhat"), F.max("ds").alias("_last")))
    return mean.select(*keys, "_last", "yhat", _steps(h)).select(
        *keys, F.date_add("_last", F.col("step")).alias("ds"), "step", "yhat")


BASELINE_FORECASTS = {
    "naive": forecast_naive,
    "seasonal_naive": forecast_seasonal_naive,
    "moving_average": forecast_moving_average,
}


def rolling_backtest(series: DataFrame, keys: Sequence[str], models: Sequence[str] = ("seasonal_naive",),
                     initial: Column | None = None, h: int = 7, step: int = 7, m: int = 7) -> DataFrame:
    """Expanding-window backtest of baseline forecasters, all folds in one plan.

    Fold f trains on the first T_f = initial + step·f points, for every T_f <=
    n - h, and forecasts the next h points.  The baseline forecasts at origin
    T_f only need the values at T_f - 1, the m values before T_f and their
    mean, so each (fold, horizon) row is joined to the series by day index.
    Default initial = max(28, floor(0.7·n)).  Rows: model, keys, fold,
    horizon, ds, actual, predicted.
    """
    keys = list(keys)
    ix = indexed(series, keys)
    w = Window.partitionBy(*keys).orderBy("i").rowsBetween(-(m - 1), 0)
    ix = ix.withColumn("_ma", F.when(F.count("y").over(w) == m, F.avg("y").over(w)))
    init = initial if initial is not None else F.greatest(F.lit(28), F.floor(F.col("n") * 0.7)).cast("int")
    heads = ix.groupBy(*keys).agg(F.first("n").alias("n"), F.first("_first").alias("_first")).withColumn("_init", init)
    heads = heads.filter((F.col("_init") >= m) & (F.col("_init") <= F.col("n") - h))
    folds = heads.select(*keys, "n", "_first", "_init",
                         F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - h - F.col("_init")) / step).cast("int")))
                         .alias("fold")).filter(F.col("_init") + step * F.col("fold") <= F.col("n") - h)
    rows = (folds.withColumn("_t", F.col("_init") + step * F.col("fold"))
            .select(*keys, "_first", "_init", "fold", "_t", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("horizon")))
    vals = ix.select(*keys, "i", "y", "_ma")
    actual = vals.select(*keys, F.col("i").alias("_ia"), F.col("y").alias("actual"))
    last = vals.select(*keys, F.col("i").alias("_il"), F.col("y").alias("_last_y"), F.col("_ma").alias("_ma_y"))
    seas = vals.select(*keys, F.col("i").alias("_is"), F.col("y").alias("_seas_y"))
    j = (rows.withColumn("_ia", F.col("_t") + F.col("horizon") - 1)
         .withColumn("_il", F.col("_t") - 1)
         .withColumn("_is", F.col("_t") - m + (F.col("horizon") - 1) % m)
         .join(actual, [*keys, "_ia"], "inner").join(last, [*keys, "_il"], "inner")
         .join(seas, [*keys, "_is"], "inner"))
    preds = {"naive": F.col("_last_y"), "seasonal_naive": F.col("_seas_y"), "moving_average": F.col("_ma_y")}
    out = None
    for name in models:
        part = j.select(F.lit(name).alias("model"), *keys, "fold", "horizon",
                        F.date_add("_first", F.col("_ia")).alias("ds"), "actual",
                        preds[name].alias("predicted"), "_init")
        out = part if out is None else out.unionByName(part)
    return out


def mase_scale(series: DataFrame, keys: Sequence[str], initial: Column | None = None, m: int = 7) -> DataFrame:
    """Mean |y_t - y_{t-m}| over the first training slice (the first ``initial`` points), floor 1e-12."""
    keys = list(keys)
    ix = indexed(series, keys)
    init = initial if initial is not None else F.greatest(F.lit(28), F.floor(F.col("n") * 0.7)).cast("int")
    lagged = ix.withColumn("_lag", F.lag("y", m).over(Window.partitionBy(*keys).orderBy("i")))
    return (lagged.filter((F.col("i") < init) & F.col("_lag").isNotNull())
            .groupBy(*keys).agg(F.avg(F.abs(F.col("y") - F.col("_lag"))).alias("_scale"))
            .withColumn("scale", F.greatest(F.col("_scale"), F.lit(1e-12))).drop("_scale"))


def _metric_aggs(eps: float = 1e-8) -> list[Column]:
    e = F.col("predicted") - F.col("actual")
    return [
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.sum(F.abs(e)) / (F.sum(F.abs("actual")) + eps)).alias("wape"),
        F.avg(200 * F.abs(e) / (F.abs("actual") + F.abs("predicted") + eps)).alias("smape"),
    ]


def forecast_metrics(backtest: DataFrame, scale: DataFrame, keys: Sequence[str],
                     by: Sequence[str] = ()) -> DataFrame:
    """Pooled (fold NULL) and per-fold MAE, RMSE, WAPE, sMAPE and MASE per series.

    One grouping-sets aggregation gives both levels.
    """
    keys = list(keys) + list(by)
    agg = backtest.groupingSets([keys, [*keys, "fold"]], *keys, "fold").agg(
        F.grouping("fold").alias("_g"), *_metric_aggs())
    return (agg.join(scale, [k for k in keys if k in scale.columns], "left")
            .select(*keys, F.when(F.col("_g") == 1, "pooled").otherwise("fold").alias("level"),
                    F.when(F.col("_g") == 0, F.col("fold")).alias("fold"),
                    "mae", "rmse", "wape", "smape", (F.col("mae") / F.col("scale")).alias("mase")))


def select_forecaster(series: DataFrame, keys: Sequence[str], models: Sequence[str] = BASELINES,
                      h: int = 7, step: int = 7) -> tuple[DataFrame, DataFrame]:
    """Per series the baseline with the lowest pooled MASE (tie to 9 decimals: earlier in ``models``).

    Backtests use initial = max(56, floor(0.6·n)).  Returns (choice, metrics);
    series too short for one fold have no choice.
    """
    keys = list(keys)
    init = F.greatest(F.lit(56), F.floor(F.col("n") * 0.6)).cast("int")
    bt = rolling_backtest(series, keys, models, initial=init, h=h, step=step)
    scale = mase_scale(series, keys, initial=init)
    metrics = forecast_metrics(bt, scale, keys, by=["model"])
    order = F.create_map(*[x for i, name in enumerate(models) for x in (F.lit(name), F.lit(i))])
    pooled = metrics.filter(F.col("level") == "pooled").withColumn("_o", order[F.col("model")])
    choice = pooled.groupBy(*keys).agg(F.min_by(F.struct("model", "mase"), F.struct(F.round("mase", 9), "_o")).alias("c"))
    return choice.select(*keys, "c.model", "c.mase"), metrics


def forecast_with(series: DataFrame, keys: Sequence[str], choice: DataFrame, h: int | Column = 14) -> DataFrame:
    """Forecast each series with its chosen baseline (``choice`` holds keys and model).

    ``h`` may be a column of ``_last``, the last day of the series.
    """
    keys = list(keys)
    out = None
    for name, fn in BASELINE_FORECASTS.items():
        part = (fn(series, keys, h).join(choice.filter(F.col("model") == name).select(*keys, "model"), keys, "inner")
                .select(*keys, "ds", "yhat", "model"))
        out = part if out is None else out.unionByName(part)
    return out


def forecast_diagnostics(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Worst horizon and weekday (Mon = 1) by MAE, error on zero and non-zero days, likely cause."""
    keys = list(keys)
    err = F.abs(F.col("predicted") - F.col("actual"))
    bt = backtest.withColumn("_e", err).withColumn("_wd", F.weekday("ds") + 1)
    by_h = bt.groupBy(*keys, "horizon").agg(F.avg("_e").alias("_m")).groupBy(*keys).agg(
        F.min_by("horizon", F.struct(-F.col("_m"), F.col("horizon"))).alias("worst_horizon"))
    by_w = bt.groupBy(*keys, "_wd").agg(F.avg("_e").alias("_m")).groupBy(*keys).agg(
        F.min_by("_wd", F.struct(-F.col("_m"), F.col("_wd"))).alias("worst_weekday"))
    zero = F.col("actual") == 0
    base = bt.groupBy(*keys).agg(F.avg(F.when(zero, F.col("_e"))).alias("mae_zero"),
                                 F.avg(F.when(~zero, F.col("_e"))).alias("mae_nonzero"),
                                 F.avg(zero.cast("double")).alias("zero_share"))
    cause = (F.when(F.col("zero_share") >= 0.3, "sparse")
             .when(F.col("mae_zero") > F.col("mae_nonzero"), "zero_day_errors").otherwise("level_shift"))
    return (base.join(by_h, keys).join(by_w, keys)
            .select(*keys, F.col("worst_horizon").cast("int"), F.col("worst_weekday").cast("int"),
                    "mae_zero", "mae_nonzero", "zero_share", cause.alias("cause")))


# ---------------------------------------------------------------- fitted models, one pandas call per series

def _holt_winters_fit(y: np.ndarray, m: int):
    """Additive Holt-Winters with (alpha, beta, gamma) chosen on a grid by one-step squared error."""
    n = len(y)
    grid = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
    best = None
    if n < 2 * m:
        return None
    level0 = y[:m].mean()
    trend0 = (y[m:2 * m].mean() - y[:m].mean()) / m
    season0 = y[:m] - level0
    for a in grid:
        for b in (0.01, 0.05, 0.1, 0.2):
            for g in (0.05, 0.1, 0.2, 0.3, 0.5):
                level, trend, season = level0, trend0, season0.copy()
                sse = 0.0
                for t in range(n):
                    s = season[t % m]
                    pred = level + trend + s
                    err = y[t] - pred
                    sse += err * err
                    new_level = a * (y[t] - s) + (1 - a) * (level + trend)
                    trend = b * (new_level - level) + (1 - b) * trend
                    season[t % m] = g * (y[t] - new_level) + (1 - g) * s
                    level = new_level
                if best is None or sse < best[0]:
                    best = (sse, a, b, g, level, trend, season.copy())
    return best


def holt_winters_frame(pdf: pd.DataFrame, keys: Sequence[str], h: int, m: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    y = pdf["y"].to_numpy(dtype=float)
    fit = _holt_winters_fit(y, m)
    cols = [*keys, "ds", "yhat", "alpha", "beta", "gamma"]
    if fit is None:
        return pd.DataFrame(columns=cols)
    _, a, b, g, level, trend, season = fit
    n = len(y)
    last = pd.Timestamp(pdf["ds"].iloc[-1])
    rows = []
    for s in range(1, h + 1):
        yhat = level + s * trend + season[(n + s - 1) % m]
        rows.append({**{k: pdf[k].iloc[0] for k in keys}, "ds": (last + pd.Timedelta(days=s)).date(),
                     "yhat": float(yhat), "alpha": a, "beta": b, "gamma": g})
    return pd.DataFrame(rows, columns=cols)


def forecast_holt_winters(series: DataFrame, keys: Sequence[str], h: int = 14, m: int = 7) -> DataFrame:
    """Additive trend and season smoothing with fitted weights, one pandas call per series.

    A series is one group of ``applyInPandas``; its size is the number of days
    in its span, so no group grows with the data volume.
    """
    keys = list(keys)
    key_types = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    schema = f"{key_types}, ds date, yhat double, alpha double, beta double, gamma double"
    return (series.select(*keys, "ds", "y").groupBy(*keys)
            .applyInPandas(lambda pdf: holt_winters_frame(pdf, keys, h, m), schema))


def trend_seasonal_frame(pdf: pd.DataFrame, keys: Sequence[str], h: int, changepoints: int = 10,
                         ridge: float = 1.0) -> pd.DataFrame:
    """Piecewise-linear trend plus weekly and yearly Fourier terms, fitted by ridge least squares."""
    pdf = pdf.sort_values("ds")
    y = pdf["y"].to_numpy(dtype=float)
    n = len(y)
    cols = [*keys, "ds", "yhat"]
    if n < 14:
        return pd.DataFrame(columns=cols)
    t_all = np.arange(n + h, dtype=float) / max(n - 1, 1)
    cps = np.linspace(0, 0.8, changepoints + 2)[1:-1]
    days = np.arange(n + h, dtype=float)
    feats = [np.ones_like(t_all), t_all] + [np.maximum(0.0, t_all - c) for c in cps]
    for period, order in ((7.0, 3), (365.25, 4)):
        for k in range(1, order + 1):
            feats.append(np.sin(2 * np.pi * k * days / period))
            feats.append(np.cos(2 * np.pi * k * days / period))
    x = np.column_stack(feats)
    xt = x[:n]
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(xt.T @ xt + penalty, xt.T @ y)
    yhat = x[n:] @ beta
    last = pd.Timestamp(pdf["ds"].iloc[-1])
    key_vals = {k: pdf[k].iloc[0] for k in keys}
    return pd.DataFrame([{**key_vals, "ds": (last + pd.Timedelta(days=s + 1)).date(), "yhat": float(v)}
                         for s, v in enumerate(yhat)], columns=cols)


def forecast_trend_seasonal(series: DataFrame, keys: Sequence[str], h: int = 14) -> DataFrame:
    """Trend plus weekly and yearly seasonality per series, one pandas call per series."""
    keys = list(keys)
    key_types = ", ".join(f"{k} {dict(series.dtypes)[k]}" for k in keys)
    return (series.select(*keys, "ds", "y").groupBy(*keys)
            .applyInPandas(lambda pdf: trend_seasonal_frame(pdf, keys, h), f"{key_types}, ds date, yhat double"))
