"""Runnable jobs over delivered no-show scores: evaluation, uplift and contact policies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import lead_days
from opsdecide.operators import evaluation as ev
from opsdecide.operators import forecast as fc
from opsdecide.operators import kpi, mart, policy, uplift
from opsdecide.plans.context import MartInputs
from opsdecide.session import materialize, shared_dir


SCORED_FROM = "2025-07-01"   # date of the first appointments that get delivered scores


def _scored(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    m = MartInputs(spark, data_dir)
    return ev.labelled_scores(m.raw.appointment_scores, m.current(*extra), extra)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: AUC, AP, Brier, log loss, precision, recall and F1 of the delivered scores."""
    return ev.classification_metrics(_scored(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model confusion counts at threshold 0.5."""
    return ev.confusion_counts(_scored(spark, data_dir))


def top_fraction_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of no-shows caught in the riskiest tenth, per model."""
    return ev.top_fraction_capture(_scored(spark, data_dir), f=0.1).drop("positives", "n")


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and risk decile: size, mean score, observed rate and gap."""
    return ev.risk_deciles(_scored(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability curve per model over ten quantile bins of the score."""
    return ev.calibration_curve(_scored(spark, data_dir), bins=10)


def calibration_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration slope and intercept per model."""
    return ev.calibration_slope(_scored(spark, data_dir))


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest error analysis per booking channel and specialty."""
    s = _scored(spark, data_dir, ["booking_channel_id", "specialty_id"]).filter(F.col("model") == "forest")
    return ev.segment_errors(s, ["booking_channel_id", "specialty_id"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The better-calibrated and the better-ranking model."""
    s = _scored(spark, data_dir)
    return ev.compare_models(ev.classification_metrics(s), ev.calibration_slope(s))


def prioritization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue recoverable by contacting the riskiest tenth, per model."""
    m = MartInputs(spark, data_dir)
    capture = ev.top_fraction_capture(ev.labelled_scores(m.raw.appointment_scores, m.current()), f=0.1)
    return ev.prioritization_impact(capture, kpi.avg_revenue_per_appointment(m.current(), m.lines))


def spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation between the logistic and forest scores of the same appointments."""
    s = MartInputs(spark, data_dir).raw.appointment_scores
    latest = ev.latest_scores(s, ["logistic", "forest"])
    a = latest.filter(F.col("model") == "logistic").select("appointment_id", F.col("p_no_show").alias("p_logistic"))
    b = latest.filter(F.col("model") == "forest").select("appointment_id", F.col("p_no_show").alias("p_forest"))
    return ev.spearman(a.join(b, "appointment_id", "inner"), "p_logistic", "p_forest")


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """High / medium / low bands of forest scores and the top-50 shortlist."""
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"])
    return policy.risk_bands(s)


# ---------------------------------------------------------------- uplift

def _uplift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = MartInputs(spark, data_dir).raw.appointment_scores
    return uplift.uplift_rows(ev.latest_scores(s, require=("p_no_show", "p_treated")))


def qini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qini coefficient of predicted uplift against the known benefit, per model."""
    return uplift.qini(_uplift_rows(spark, data_dir))


def uplift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted uplift and known benefit per uplift decile, per model."""
    return uplift.uplift_deciles(_uplift_rows(spark, data_dir))


def policy_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known benefit of treating the top fractions by uplift, per model."""
    return uplift.policy_value_curve(_uplift_rows(spark, data_dir))


def segment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the top fifth by uplift over-represents the segments where the reminder works."""
    m = MartInputs(spark, data_dir)
    eligible = m.appointments.filter(F.col("appointment_status_id").isin(1, 3))
    visits = mart.first_visit_flags(eligible).select("appointment_id", "visit")
    a = (m.appointments.join(visits, "appointment_id", "left")
         .select("appointment_id",
                 (lead_days() >= 15).cast("int").alias("lead"),
                 (F.coalesce(F.col("booking_channel_id"), F.lit(0)) == 1).cast("int").alias("web"),
                 (F.hour("appointment_start") >= 15).cast("int").alias("hour"),
                 (F.col("visit") == "first").cast("int").alias("first")))
    rows = _uplift_rows(spark, data_dir).join(a, "appointment_id", "inner")
    out = uplift.segment_recovery(rows, ["lead", "web", "hour", "first"], f=0.2)
    rec = ((F.col("lift_lead") > 0.02) | (F.col("lift_web") > 0.02)
           | ((F.col("lift_hour") > 0.02) & (F.col("lift_first") > 0)))
    return out.withColumn("recovered", F.coalesce(rec, F.lit(False)))


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known effect of the extra reminder overall and per booking channel, with observed arm rates."""
    m = MartInputs(spark, data_dir)
    forest = ev.latest_scores(m.raw.appointment_scores, ["forest"], require=()).select(
        "appointment_id", "true_benefit")
    rows = (m.eligible_appointments().select("appointment_id", "booking_channel_id", "extra_reminder", "y")
            .join(forest, "appointment_id", "inner"))
    return uplift.treatment_effects(rows, "booking_channel_id", "channel")


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible extra-reminder arm per appointment; same-day bookings stay in control."""
    a = MartInputs(spark, data_dir).appointments
    lead = F.datediff("appointment_date", "booking_date")
    return uplift.assign_treatment(a.withColumn("lead", lead.cast("int")), "appointment_id", F.col("lead"),
                                   seed=42).select("appointment_id", "lead", "arm")


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of the extra-reminder arms on pre-visit covariates."""
    a = MartInputs(spark, data_dir).appointments
    rows = a.select("extra_reminder", lead_days().alias("lead_days"), F.hour("appointment_start").alias("hour"),
                    "reminder_sent",
                    (F.coalesce(F.col("booking_channel_id"), F.lit(0)) == 1).cast("int").alias("web"))
    return uplift.covariate_balance(rows, "extra_reminder", ["lead_days", "hour", "reminder_sent", "web"])


# ---------------------------------------------------------------- thresholds and policies

def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of contacting the riskiest appointments above each threshold, per model."""
    return policy.threshold_sweep(_scored(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best threshold per model and the best model."""
    return policy.best_threshold(policy.threshold_sweep(_scored(spark, data_dir)))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best threshold per model over a grid of missed-no-show costs and benefits."""
    return policy.threshold_sensitivity(_scored(spark, data_dir))


def _frame(spark: SparkSession, data_dir: str, benefit: float = 10.0, cost: float = 0.4) -> DataFrame:
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"])
    return policy.decision_frame(s, benefit, cost)


def decision_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment risk, uplift, benefit, net value and margin (B 10, C 0.4)."""
    return _frame(spark, data_dir)


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact policies compared on predicted and known net value (B 10, C 0.4, capacity 30)."""
    return policy.compare_policies(_frame(spark, data_dir), policy.PolicyConfig())


def policy_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning policy per benefit and contact cost."""
    return policy.policy_cost_sensitivity(_frame(spark, data_dir))


def policy_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regret of each policy over the 240-cell sensitivity grid."""
    return policy.policy_sensitivity_grid(_frame(spark, data_dir))


def policy_win_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in the grid each policy wins."""
    return policy.policy_win_regions(policy.policy_sensitivity_grid(_frame(spark, data_dir)))


def policy_frontiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the winning policy changes between neighbouring cells of the sensitivity grid.

    The 240-cell grid is written once and read by the four axis scans.
    """
    cells = materialize(policy.policy_sensitivity_grid(_frame(spark, data_dir)), "policy-grid")
    return policy.policy_frontiers(cells)


def publish_policy_consensus(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the winner of every grid cell over monthly batches, the share of stable cells and the cells won per policy."""
    months = MartInputs(spark, data_dir).current().select("appointment_id", F.trunc("appointment_date", "month").alias("month"))
    frame = materialize(_frame(spark, data_dir).join(months, "appointment_id"), "monthly-decisions")
    cells = policy.policy_consensus(policy.policy_sensitivity_grid(frame, by=["month"]), "month")
    paths = {name: os.path.join(out_dir, name) for name in ("cells", "stable_share", "cells_won")}
    cells.write.mode("overwrite").parquet(paths["cells"])
    written = spark.read.parquet(paths["cells"])
    written.agg(F.avg(F.col("stable").cast("int")).alias("stable_share")).write.mode("overwrite").parquet(
        paths["stable_share"])
    written.groupBy("winner").agg(F.count("*").alias("cells")).write.mode("overwrite").parquet(paths["cells_won"])
    return paths


def policy_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, agreement and mean regrets of every grid cell over the monthly score batches, as written."""
    return spark.read.parquet(publish_policy_consensus(spark, data_dir, shared_dir(spark, "policy-consensus"))["cells"])


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen policy and, for every scored appointment, the action, priority and reason (B 10, C 0.2), as written."""
    cfg = policy.PolicyConfig(benefit=10.0, cost=0.2, quality=0.8)
    return materialize(policy.prescribe(_frame(spark, data_dir, cfg.benefit, cfg.cost), cfg), "contact-list")


def cost_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen policy and contact count when the contact cost is scaled."""
    cfg = policy.PolicyConfig(benefit=10.0, cost=0.2, quality=0.8)
    return policy.cost_what_if(_frame(spark, data_dir, cfg.benefit, cfg.cost), cfg)


def intervention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-value intervention for the 200 riskiest appointments, written with its per-action mix."""
    paths = publish_intervention_plan(spark, data_dir, shared_dir(spark, "interventions"))
    return spark.read.parquet(paths["plan"]).select("appointment_id", "risk", "action", "runner_up", "slots", "net", "priority")


def demand_pressure(spark: SparkSession, data_dir: str, start: str = SCORED_FROM) -> DataFrame:
    """Intervention priority of every scored appointment, weighted by its day's forecast demand over capacity.

    Demand before ``start`` is forecast per specialty up to the last scored appointment, with the baseline that wins
    the series' backtest.  Days without a forecast count as normal.
    """
    m, keys = MartInputs(spark, data_dir), ["specialty_id"]
    appts = m.current(*keys).select("appointment_id", "appointment_date", *keys)
    series = materialize(fc.daily_series(appts.filter(F.col("appointment_date") < F.lit(start).cast("date")), keys=keys),
                         "daily-series")
    choice = materialize(fc.select_forecaster(series, keys)[0], "chosen-forecaster")
    scores = m.raw.appointment_scores
    until = appts.join(scores, "appointment_id", "left_semi").agg(F.max("appointment_date")).first()[0]
    forecast = fc.forecast_with(series, keys, choice, F.datediff(F.lit(until).cast("date"), "_last"))
    pressure = policy.demand_pressure(forecast, keys).withColumnRenamed("ds", "appointment_date")
    rows = (ev.latest_scores(scores, ["forest"], require=()).select("appointment_id", F.col("p_no_show").alias("risk"))
            .join(appts, "appointment_id", "left").join(pressure, [*keys, "appointment_date"], "left")
            .withColumn("pressure", F.coalesce("pressure", F.lit(1.0))))
    columns = ["appointment_date", *keys, "demand", "capacity", "pressure"]
    plan = policy.recommend_interventions(rows, policy.catalog_frame(spark), None, F.col("pressure"), keep=columns)
    return plan.select("appointment_id", *columns, "priority")


def intervention_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action of the intervention plan: count and mean risk, effect, uptake, revenue, cost."""
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"], require=())
    risk = s.select("appointment_id", F.col("p_no_show").alias("risk"))
    return policy.intervention_mix(policy.recommend_interventions(risk, policy.catalog_frame(spark), k=200))


def publish_intervention_plan(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the intervention plan and, from the written plan, its per-action mix."""
    s = ev.latest_scores(MartInputs(spark, data_dir).raw.appointment_scores, ["forest"], require=())
    risk = s.select("appointment_id", F.col("p_no_show").alias("risk"))
    paths = {name: os.path.join(out_dir, name) for name in ("plan", "mix")}
    policy.recommend_interventions(risk, policy.catalog_frame(spark), k=200).write.mode("overwrite").parquet(
        paths["plan"])
    policy.intervention_mix(spark.read.parquet(paths["plan"])).write.mode("overwrite").parquet(paths["mix"])
    return paths
