"""Runnable modelling-population jobs: features, temporal split and drift monitoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.operators import features as ft
from opsdecide.operators import monitor
from opsdecide.plans.context import MartInputs
from opsdecide.session import materialize, shared_dir

NUMERIC = ["lead_days", "hour"]
CATEGORICAL = ["booking_channel_id", "specialty_id", "age_band"]


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start hour, booking hour, weekday, month and lead days of every current appointment."""
    return ft.calendar_features(MartInputs(spark, data_dir).appointments)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior visits and no-shows of the patient and the provider for every eligible appointment."""
    return ft.history_features(MartInputs(spark, data_dir).eligible_appointments())


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of the modelling rows by a cutoff on distinct dates."""
    e = MartInputs(spark, data_dir).eligible
    return ft.temporal_split(e).select("appointment_id", "appointment_date", "split", "cutoff")


def _windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = MartInputs(spark, data_dir).eligible_with("appointment_start", "booking_date", "booking_channel_id", "specialty_id")
    calendar = ft.calendar_columns()
    rows = rows.select("appointment_date", "label", *CATEGORICAL, *[calendar[c].alias(c) for c in NUMERIC])
    values = materialize(monitor.daily_values(rows, [*NUMERIC, "label"], CATEGORICAL), "daily-values")
    return materialize(monitor.windowed_values(values), "windowed-values")


def time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three contiguous date windows of the modelling population, described."""
    return monitor.window_summary(_windowed(spark, data_dir))


def _last_window_only(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("window").alias("_w"))
    return df.crossJoin(last).filter(F.col("window") == F.col("_w")).drop("_w", "window")


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and mean shift of lead days and hour, last window against the first."""
    out = monitor.numeric_drift(_windowed(spark, data_dir), NUMERIC)
    return _last_window_only(out).select("feature", "psi", "mean_shift", "alert")


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total variation of channel, specialty and age band, last window against the first."""
    out = monitor.categorical_drift(_windowed(spark, data_dir), CATEGORICAL)
    return _last_window_only(out).select("feature", "tv", "levels", "alert")


def prevalence_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show prevalence change of each later window against the first."""
    return monitor.prevalence_drift(_windowed(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drift checks of each later window with alerts, as written beside the list of alerts."""
    return spark.read.parquet(publish_drift_report(spark, data_dir, shared_dir(spark, "drift"))["drift_report"])


def publish_drift_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the drift report, then the distinct alerts (check, feature) read back from it."""
    paths = {name: os.path.join(out_dir, name) for name in ("drift_report", "alerts")}
    monitor.drift_report(_windowed(spark, data_dir), NUMERIC, CATEGORICAL).write.mode("overwrite").parquet(paths["drift_report"])
    (spark.read.parquet(paths["drift_report"]).filter(F.col("alert")).select("check", "feature").distinct()
     .write.mode("overwrite").parquet(paths["alerts"]))
    return paths
