"""Checks on a delivered scored dataset, and calibration of its prevalence.

``validate_scores`` is one grouped aggregate per model over the latest
scores joined to the current appointments.  ``match_prevalence`` finds an
intercept shift by narrowing a bracket: every pass scores a whole grid of
candidate shifts in a single aggregate (one column per shift), so the number
of scans is the number of passes, a handful, whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED, NO_SHOW, sigmoid


def validate_scores(raw_scores: DataFrame, latest: DataFrame, appts: DataFrame, target: float = 0.13,
                    since: str = "2025-07-01", min_coverage: float = 0.99) -> DataFrame:
    """Per model: prevalence against target, duplicate ids, NULL and out-of-range scores, coverage."""
    status = appts.select("appointment_id", "appointment_status_id", "appointment_date")
    dup = raw_scores.groupBy("model").agg(
        (F.count(F.lit(1)) - F.count_distinct("appointment_id")).alias("duplicate_ids"))
    j = latest.join(status, "appointment_id", "left")
    labelled = F.col("appointment_status_id").isin(ATTENDED, NO_SHOW)
    per = j.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(labelled).alias("_nl"),
        F.count_if(F.col("appointment_status_id") == NO_SHOW).alias("_pos"),
        F.count_if(F.col("p_no_show").isNull()).alias("null_scores"),
        F.count_if((F.col("p_no_show") < 0) | (F.col("p_no_show") > 1)).alias("out_of_range"))
    due = status.filter(F.coalesce(F.col("appointment_status_id").isin(ATTENDED, NO_SHOW), F.lit(False))
                        & (F.col("appointment_date") >= F.lit(since).cast("date")))
    models = latest.select("model").distinct()
    covered = (due.crossJoin(F.broadcast(models))
               .join(latest.select("appointment_id", "model", F.lit(1).alias("_has")), ["appointment_id", "model"],
                     "left")
               .groupBy("model").agg(F.count(F.lit(1)).alias("_due"), F.count("_has").alias("_hit")))
    prevalence = F.when(F.col("_nl") > 0, F.col("_pos") / F.col("_nl"))
    tol = F.greatest(F.lit(0.015), 2 * F.sqrt(F.lit(target * (1 - target)) / F.col("_nl")))
    ok = F.coalesce(F.abs(prevalence - F.lit(target)) <= tol, F.lit(False))
    coverage = F.when(F.col("_due") > 0, F.col("_hit") / F.col("_due"))
    out = per.join(dup, "model", "left").join(covered, "model", "left")
    return out.select(
        "model", F.col("n").cast("bigint").alias("n"), prevalence.alias("prevalence"), ok.alias("prevalence_ok"),
        F.col("duplicate_ids").cast("bigint").alias("duplicate_ids"),
        F.col("null_scores").cast("bigint").alias("null_scores"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"), coverage.alias("coverage"),
        (ok & (F.col("null_scores") == 0) & (F.col("out_of_range") == 0)
         & F.coalesce(coverage >= min_coverage, F.lit(False))).alias("passed"))


def match_prevalence(logits: DataFrame, z: str = "z", target: float = 0.13, lo: float = -8.0, hi: float = 4.0,
                     clip_lo: float = 0.02, clip_hi: float = 0.85, tol: float = 1e-4, grid: int = 32,
                     max_passes: int = 12) -> DataFrame:
    """Shift s such that mean(clip(sigmoid(z + s))) is within ``tol`` of ``target``.

    The mean is non-decreasing in s.  Each pass evaluates ``grid`` + 1 evenly
    spaced shifts over the current bracket in one aggregate, then keeps the
    sub-interval that contains the target.  Raises if the target lies
    outside the values at the bracket ends or no pass gets within ``tol``.
    """
    spark = logits.sparkSession
    data = logits.select(F.col(z).alias("_z")).filter(F.col("_z").isNotNull()).persist()

    def means(shifts: list[float]) -> list[float]:
        aggs = [F.avg(F.least(F.greatest(sigmoid(F.col("_z") + F.lit(s)), F.lit(clip_lo)), F.lit(clip_hi)))
                .alias(f"m{i}") for i, s in enumerate(shifts)]
        row = data.agg(*aggs).collect()[0]
        return [row[f"m{i}"] for i in range(len(shifts))]

    a, b = lo, hi
    for it in range(1, max_passes + 1):
        shifts = [a + (b - a) * i / grid for i in range(grid + 1)]
        vals = means(shifts)
        if it == 1 and not (vals[0] - tol <= target <= vals[-1] + tol):
            data.unpersist()
            raise ValueError(f"target {target} is outside [{vals[0]}, {vals[-1]}] over shifts [{lo}, {hi}]")
        best = min(range(len(shifts)), key=lambda i: (abs(vals[i] - target), i))
        if abs(vals[best] - target) <= tol:
            data.unpersist()
            return spark.createDataFrame([(float(shifts[best]), float(vals[best]), it)],
                                         "shift double, achieved double, iterations int")
        idx = next((i for i in range(len(vals) - 1) if vals[i] <= target <= vals[i + 1]), best)
        a, b = shifts[idx], shifts[min(idx + 1, grid)]
        if math.isclose(a, b):
            break
    data.unpersist()
    raise ValueError("prevalence match did not converge")
