"""Runnable demand-forecasting jobs: daily series per specialty, baselines, backtests, selection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import VOID
from opsdecide.operators import forecast as fc
from opsdecide.plans.context import MartInputs
from opsdecide.session import materialize, shared_dir

KEYS = ["specialty_id"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily series per specialty, written once: every forecaster and backtest reads it again."""
    return materialize(fc.daily_series(MartInputs(spark, data_dir).current(*KEYS), "appointment_date", KEYS),
                       "daily-series")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily appointment counts per specialty, all statuses."""
    return _series(spark, data_dir)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean billed amount per specialty and day; days without billing take the last known one, leading days the first."""
    m = MartInputs(spark, data_dir)
    lines = (m.lines.filter(F.col("billing_status_id") != VOID).select("appointment_id", "billing_date", "line_amount")
             .join(m.current(*KEYS).select("appointment_id", *KEYS), "appointment_id"))
    return fc.fill_missing(fc.daily_means(lines, "line_amount", "billing_date", KEYS), KEYS).select(*KEYS, "ds", "y", "filled")


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value forecast of each specialty's series for 14 days."""
    return fc.forecast_naive(_series(spark, data_dir), KEYS, 14)


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal-naive forecast for 14 days."""
    return fc.forecast_seasonal_naive(_series(spark, data_dir), KEYS, 14, 7)


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat seven-day moving-average forecast for 14 days."""
    return fc.forecast_moving_average(_series(spark, data_dir), KEYS, 14, 7)


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window backtest of the seasonal-naive forecaster (h 7, step 7)."""
    bt = fc.rolling_backtest(_series(spark, data_dir), KEYS, ["seasonal_naive"])
    return bt.select(*KEYS, "fold", "horizon", "ds", "actual", "predicted")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled and per-fold error metrics of the seasonal-naive backtest."""
    s = _series(spark, data_dir)
    bt = fc.rolling_backtest(s, KEYS, ["seasonal_naive"])
    return fc.forecast_metrics(bt, fc.mase_scale(s, KEYS), KEYS)


def select_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty, the baseline with the lowest pooled backtest MASE."""
    choice, _ = fc.select_forecaster(_series(spark, data_dir), KEYS)
    return choice


def forecast_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the seasonal-naive backtest fails, per specialty."""
    bt = fc.rolling_backtest(_series(spark, data_dir), KEYS, ["seasonal_naive"])
    return fc.forecast_diagnostics(bt, KEYS)


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive Holt-Winters forecasts per specialty for 14 days."""
    return fc.forecast_holt_winters(_series(spark, data_dir), KEYS, 14, 7).select(*KEYS, "ds", "yhat")


def forecast_trend_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-linear trend with weekly and yearly seasonality per specialty, 14 days."""
    return fc.forecast_trend_seasonal(_series(spark, data_dir), KEYS, 14)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day demand per specialty from the baseline that wins each series' backtest, as written."""
    return spark.read.parquet(publish_demand_forecast(spark, data_dir, shared_dir(spark, "demand"))["forecast"])


def publish_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write backtest metrics per series and model, the chosen model per series and the forecast."""
    s = _series(spark, data_dir)
    choice, metrics = fc.select_forecaster(s, KEYS)
    paths = {name: os.path.join(out_dir, name) for name in ("backtest_metrics", "chosen_model", "forecast")}
    metrics.write.mode("overwrite").parquet(paths["backtest_metrics"])
    choice.write.mode("overwrite").parquet(paths["chosen_model"])
    fc.forecast_with(s, KEYS, spark.read.parquet(paths["chosen_model"]), 14).write.mode("overwrite").parquet(
        paths["forecast"])
    return paths
