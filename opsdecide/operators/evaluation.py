"""Evaluation of delivered risk scores against observed outcomes.

Inputs are long tables: one row per (id, model) with a score ``p`` and an
outcome ``y`` (1 = no-show).  Every operator takes ``by`` keys (model by
default), so several models, seeds or segments share one job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED, NO_SHOW, count_if, exact_ratio
from opsdecide.functions.joins import join_keys
from opsdecide.functions.ranking import exact_quantiles, global_rank, running_totals
from opsdecide.operators.mart import latest_version


def latest_scores(scores: DataFrame, models: Sequence[str] | None = None,
                  require: Sequence[str] = ("p_no_show",)) -> DataFrame:
    """Latest delivered score per (appointment_id, model), where it has all of ``require``.

    Re-scored rows replace earlier ones, also if they lack a value: latest scored_at, then higher p_no_show.
    """
    s = scores.filter(F.col("model").isin(list(models))) if models else scores
    latest = latest_version(s, ["appointment_id", "model"], [F.col("scored_at").desc(), F.col("p_no_show").desc()])
    return latest.dropna(subset=list(require)) if require else latest


def labelled_scores(scores: DataFrame, appts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Scores joined to current attended/no-show appointments: (appointment_id, model, p, y, extra...)."""
    eligible = (appts.filter(F.col("appointment_status_id").isin(ATTENDED, NO_SHOW))
                .select("appointment_id", (F.col("appointment_status_id") == NO_SHOW).cast("int").alias("y"),
                        *extra))
    return (latest_scores(scores).select("appointment_id", "model", F.col("p_no_show").alias("p"))
            .join(eligible, "appointment_id", "inner"))


def with_group_size(df: DataFrame, by: Sequence[str], name: str = "_n") -> DataFrame:
    """Attach the row count of each group by a broadcast of the group sizes.

    Groups are models, seeds or segments, so there are few of them, and a large one stays spread over its tasks.
    """
    by = list(by)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return join_keys(df, F.broadcast(sizes), by, "inner")


def _auc_ap(scored: DataFrame, by: Sequence[str], p: str, y: str) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and average precision per group.

    Rows are first collapsed to distinct scores, then one running sum over the
    ascending scores gives, for every score s, the negatives below s and the
    true and false positives at threshold s.
    """
    by = list(by)
    distinct = scored.groupBy(*by, p).agg(count_if(F.col(y) == 1).alias("pos"),
                                          count_if(F.col(y) == 0).alias("neg"))
    run = running_totals(distinct, by, [(p, True)], ["pos", "neg"], rank_col="_r")
    totals = distinct.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    run = join_keys(run, F.broadcast(totals), by, "inner")
    neg_below = F.col("cum_neg") - F.col("neg")
    tp = F.col("_P") - (F.col("cum_pos") - F.col("pos"))
    fp = F.col("_N") - (F.col("cum_neg") - F.col("neg"))
    both = (F.col("_P") > 0) & (F.col("_N") > 0)
    return run.groupBy(*by).agg(
        F.first("_P").alias("_P"), F.first("_N").alias("_N"),
        F.sum(F.col("pos") * (neg_below + 0.5 * F.col("neg"))).alias("_auc_num"),
        F.sum(F.when(F.col("pos") > 0, F.col("pos") * tp / (tp + fp))).alias("_ap_num"),
    ).select(
        *by,
        F.when(both, F.col("_auc_num") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.when(both, F.col("_ap_num") / F.col("_P")).alias("ap"),
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ("model",), t: float = 0.5,
                           p: str = "p", y: str = "y") -> DataFrame:
    """n, positives, AUC, AP, Brier, log loss and precision/recall/F1 at ``t`` per group.

    AUC, AP and log loss are NULL when only one class is present; precision,
    recall and F1 are 0 on a zero denominator.
    """
    by = list(by)
    eps = 1e-7
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    pred = F.col(p) >= t
    base = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col(y) == 1).alias("positives"),
        F.avg((F.col(p) - F.col(y)) ** 2).alias("brier"),
        F.avg(-(F.col(y) * F.log(pc) + (1 - F.col(y)) * F.log(1 - pc))).alias("_ll"),
        count_if(pred & (F.col(y) == 1)).alias("_tp"),
        count_if(pred & (F.col(y) == 0)).alias("_fp"),
        count_if(~pred & (F.col(y) == 1)).alias("_fn"),
    )
    prec = F.when(F.col("_tp") + F.col("_fp") > 0, F.col("_tp") / (F.col("_tp") + F.col("_fp"))).otherwise(0.0)
    rec = F.when(F.col("_tp") + F.col("_fn") > 0, F.col("_tp") / (F.col("_tp") + F.col("_fn"))).otherwise(0.0)
    two_class = (F.col("positives") > 0) & (F.col("positives") < F.col("n"))
    out = (join_keys(base, _auc_ap(scored, by, p, y), by, "left")
           .withColumn("precision", prec).withColumn("recall", rec))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.select(*by, "n", "positives", "auc", "ap", "brier",
                      F.when(two_class, F.col("_ll")).alias("log_loss"), "precision", "recall",
                      f1.alias("f1"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ("model",), t: float = 0.5,
                     p: str = "p", y: str = "y") -> DataFrame:
    """TP, FP, TN, FN with p >= t predicted positive, and accuracy."""
    pred, pos = F.col(p) >= t, F.col(y) == 1
    return (scored.groupBy(*by).agg(count_if(pred & pos).alias("tp"), count_if(pred & ~pos).alias("fp"),
                                    count_if(~pred & ~pos).alias("tn"), count_if(~pred & pos).alias("fn"),
                                    F.count(F.lit(1)).alias("_n"))
            .withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("_n")).drop("_n"))


def top_fraction_capture(scored: DataFrame, by: Sequence[str] = ("model",), f: float = 0.1,
                         p: str = "p", y: str = "y", id_col: str = "appointment_id") -> DataFrame:
    """Positives among the top k = max(1, ceil(n·f)) scores (ties by id) and capture rates."""
    by = list(by)
    ranked = with_group_size(global_rank(scored, by, [(p, False), (id_col, True)]), by)
    k = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(f))).cast("bigint")
    agg = ranked.groupBy(*by).agg(
        F.first("_n").alias("n"), F.first(k).alias("k"),
        count_if((F.col("rank") <= k) & (F.col(y) == 1)).alias("positives_top"),
        count_if(F.col(y) == 1).alias("positives"))
    return agg.select(*by, "k", "positives_top",
                      exact_ratio("positives_top", "positives").alias("capture"),
                      (F.col("positives_top") / F.col("k")).alias("rate_top"),
                      (F.col("positives") / F.col("n")).alias("base_rate"),
                      "positives", "n")


def risk_deciles(scored: DataFrame, by: Sequence[str] = ("model",), p: str = "p", y: str = "y",
                 id_col: str = "appointment_id") -> DataFrame:
    """Decile ceil(10·r/n) of the ascending rank r (ties by id); size, mean score, observed rate, gap."""
    by = list(by)
    ranked = with_group_size(global_rank(scored, by, [(p, True), (id_col, True)]), by)
    dec = F.ceil(F.col("rank") * 10 / F.col("_n")).cast("int")
    return (ranked.groupBy(*by, dec.alias("decile"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"), F.avg(y).alias("observed"),
                 count_if(F.col(y) == 1).alias("positives"))
            .withColumn("gap", F.col("observed") - F.col("mean_p")))


def calibration_curve(scored: DataFrame, by: Sequence[str] = ("model",), bins: int = 10,
                      p: str = "p", y: str = "y") -> DataFrame:
    """Mean score and observed rate per quantile bin of the score.

    Edges are the 0, 1/bins, ..., 1 quantiles (linear), de-duplicated; a row's
    bin is the number of inner edges strictly below its score.  Groups with
    one class or fewer than ``bins`` rows give no rows.
    """
    by = list(by)
    qs = [i / bins for i in range(bins + 1)]
    edges = (exact_quantiles(scored, by, p, qs)
             .groupBy(*by).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("_edges")))
    stats = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_pos"))
    ok = stats.filter((F.col("_n") >= bins) & (F.col("_pos") > 0) & (F.col("_pos") < F.col("_n")))
    inner = F.slice("_edges", 2, F.greatest(F.size("_edges") - 2, F.lit(0)))
    binned = (scored.join(F.broadcast(edges.join(ok, by, "inner")), by, "inner")
              .withColumn("bin", F.size(F.filter(inner, lambda e: e < F.col(p))).cast("int")))
    return binned.groupBy(*by, "bin").agg(F.avg(p).alias("mean_p"), F.avg(y).alias("observed"),
                                          F.count(F.lit(1)).alias("n"))


def logistic_fit_1d(df: DataFrame, by: Sequence[str], x: str, y: str, max_iter: int = 50,
                    tol: float = 1e-10) -> DataFrame:
    """Unpenalised maximum-likelihood logistic regression y ~ a + b·x per group.

    Newton-Raphson: each iteration is one aggregation of the gradient and
    Hessian over all groups at once; only two coefficients per group return
    to the driver.  The (group, x, y) input is persisted for the iterations.
    Groups with one class (no finite optimum) get NULLs.
    """
    by = list(by)
    spark = df.sparkSession
    data = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")).persist()
    try:
        types = dict(data.dtypes)
        stats = data.groupBy(*by).agg(F.sum("_y").alias("s"), F.count(F.lit(1)).alias("n")).collect()
        all_keys = [tuple(r[c] for c in by) for r in stats]
        keys = [tuple(r[c] for c in by) for r in stats if 0 < r["s"] < r["n"]]
        coefs = {k: (0.0, 0.0) for k in keys}
        key_schema = [f"{c} {types[c]}" for c in by]
        active = set(keys)
        for _ in range(max_iter):
            if not active:
                break
            cdf = spark.createDataFrame([(*k, *coefs[k]) for k in active], ", ".join(key_schema + ["_a double",
                                                                                                   "_b double"]))
            eta = F.col("_a") + F.col("_b") * F.col("_x")
            mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
            w = mu * (F.lit(1.0) - mu)
            r = F.col("_y") - mu
            sums = (data.join(F.broadcast(cdf), by, "inner").groupBy(*by).agg(
                F.sum(r).alias("g0"), F.sum(r * F.col("_x")).alias("g1"),
                F.sum(w).alias("h00"), F.sum(w * F.col("_x")).alias("h01"),
                F.sum(w * F.col("_x") * F.col("_x")).alias("h11"))).collect()
            for row in sums:
                k = tuple(row[c] for c in by)
                det = row["h00"] * row["h11"] - row["h01"] ** 2
                if det <= 0 or not math.isfinite(det):
                    active.discard(k)
                    continue
                da = (row["h11"] * row["g0"] - row["h01"] * row["g1"]) / det
                db = (-row["h01"] * row["g0"] + row["h00"] * row["g1"]) / det
                a, b = coefs[k]
                coefs[k] = (a + da, b + db)
                if abs(da) < tol and abs(db) < tol:
                    active.discard(k)
    finally:
        data.unpersist()
    rows = [(*k, coefs[k][1] if k in coefs else None, coefs[k][0] if k in coefs else None) for k in all_keys]
    return spark.createDataFrame(rows, ", ".join(key_schema + ["slope double", "intercept double"]))


def calibration_slope(scored: DataFrame, by: Sequence[str] = ("model",), p: str = "p",
                      y: str = "y") -> DataFrame:
    """Slope and intercept of a logistic fit of y on logit(p), p clipped to [1e-6, 1 - 1e-6]."""
    pc = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return logistic_fit_1d(scored.withColumn("_lx", F.log(pc / (1 - pc))), by, "_lx", y)


def segment_errors(scored: DataFrame, segments: Sequence[str], t: float = 0.5, p: str = "p",
                   y: str = "y") -> DataFrame:
    """Per (segment, value), NULL included: size, rates, Brier, AUC and FP/FN rates at ``t``."""
    long = scored.select(p, y, F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value")) for s in segments
    ])).alias("_s")).select("_s.segment", "_s.value", p, y)
    by = ["segment", "value"]
    pred, pos = F.col(p) >= t, F.col(y) == 1
    base = long.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), count_if(pos).alias("positives"),
        F.avg(y).alias("observed"), F.avg(p).alias("predicted"),
        F.avg((F.col(p) - F.col(y)) ** 2).alias("brier"),
        count_if(pred & ~pos).alias("fp"), count_if(~pred & pos).alias("fn"))
    auc = _auc_ap(long, by, p, y).select(*by, "auc")
    return (join_keys(base, auc, by, "left")
            .select(*by, "n", "positives", "observed", "predicted", "brier", "auc", "fp", "fn",
                    (F.col("fp") / F.greatest(F.col("n") - F.col("positives"), F.lit(1))).alias("fp_rate"),
                    (F.col("fn") / F.greatest(F.col("positives"), F.lit(1))).alias("fn_rate")))


def compare_models(metrics: DataFrame, slopes: DataFrame) -> DataFrame:
    """Better-calibrated (|slope - 1| + |intercept|, tie logistic) and better-ranking (AUC, tie forest)."""
    cal = slopes.select("model", (F.abs(F.col("slope") - 1) + F.abs("intercept")).alias("_err"))
    tie_cal = F.when(F.col("model") == "logistic", 0).otherwise(1)
    tie_rank = F.when(F.col("model") == "forest", 0).otherwise(1)
    best_cal = cal.filter(F.col("_err").isNotNull()).agg(
        F.min_by("model", F.struct("_err", tie_cal, "model")).alias("better_calibrated"))
    m = metrics.select("model", "auc")
    best_rank = m.filter(F.col("auc").isNotNull()).agg(
        F.min_by("model", F.struct(-F.col("auc"), tie_rank, "model")).alias("better_ranking"),
        F.max(F.when(F.col("model") == "logistic", F.col("auc"))).alias("auc_logistic"),
        F.max(F.when(F.col("model") == "forest", F.col("auc"))).alias("auc_forest"))
    return best_cal.crossJoin(best_rank)


def prioritization_impact(capture: DataFrame, avg_revenue: DataFrame, refill: float = 1.0) -> DataFrame:
    """Revenue recoverable from the top fraction versus all revenue at risk."""
    j = capture.crossJoin(avg_revenue.select("avg_revenue"))
    slots = F.col("positives_top") * F.lit(refill)
    return j.select("model", slots.cast("double").alias("slots"),
                    (slots * F.col("avg_revenue")).alias("recovered"),
                    (F.col("positives") * F.col("avg_revenue")).alias("at_risk")).withColumn(
        "share", F.when(F.col("at_risk") != 0, F.col("recovered") / F.col("at_risk")))


def spearman(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of average ranks; 0 if n < 2 or either side is constant.

    Mid-ranks come from value counts: a value's rank is the number of smaller
    values plus the mean position of its ties.
    """
    def mid_rank(col_name: str) -> DataFrame:
        counts = pairs.groupBy(col_name).agg(F.count(F.lit(1)).alias("_c"))
        run = running_totals(counts, [], [(col_name, True)], ["_c"], rank_col="_r")
        return run.select(col_name, (F.col("cum__c") - F.col("_c") + (F.col("_c") + 1) / 2.0).alias("_mr_" + col_name))

    ranked = pairs.join(mid_rank(a), a, "left").join(mid_rank(b), b, "left")
    agg = ranked.agg(F.count(F.lit(1)).alias("n"), F.corr("_mr_" + a, "_mr_" + b).alias("_rho"),
                     F.stddev_pop("_mr_" + a).alias("_sa"), F.stddev_pop("_mr_" + b).alias("_sb"))
    return agg.select("n", F.when((F.col("n") < 2) | (F.col("_sa") == 0) | (F.col("_sb") == 0) |
                                  F.col("_rho").isNull(), 0.0).otherwise(F.col("_rho")).alias("rho"))
