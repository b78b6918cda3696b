"""Runnable jobs over a delivered scored dataset: validation, prevalence matching, plan uncertainty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import logit
from opsdecide.operators import evaluation as ev
from opsdecide.operators import policy, validation
from opsdecide.plans.context import MartInputs


def validate_scored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: prevalence near 0.13, duplicates, NULL and out-of-range scores, coverage of due appointments."""
    m = MartInputs(spark, data_dir)
    raw = m.raw.appointment_scores
    return validation.validate_scores(raw, ev.latest_scores(raw, require=()), m.appointments)


def match_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept shift of the forest scores' log-odds that brings their clipped mean to 0.13."""
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"])
    return validation.match_prevalence(s.select(logit("p_no_show").alias("z")), target=0.13)


def impact_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resampled 5-95% bands of recovered slots, revenue, cost and net of the intervention plan."""
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"], require=())
    risk = s.select("appointment_id", F.col("p_no_show").alias("risk"))
    recs = policy.recommend_interventions(risk, policy.catalog_frame(spark), k=200, pressure=1.0)
    return policy.impact_intervals(recs, replicates=1000)
