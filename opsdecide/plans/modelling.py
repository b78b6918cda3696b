"""Runnable modelling jobs: train and score the no-show models, explain, segment, uplift.

Training jobs write their artefacts (fitted models, split summary, hold-out
predictions, metrics, importances, the selected model) under an output
folder; the registered jobs use a fresh folder below the session's
checkpoint directory and return the written hold-out table.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED, NO_SHOW
from opsdecide.functions.ranking import top_k
from opsdecide.operators import attributions as att
from opsdecide.operators import evaluation as ev
from opsdecide.operators import features as ft
from opsdecide.operators import clusters, mart, monitor, uplift
from opsdecide.operators import models as md
from opsdecide.plans.context import MartInputs
from opsdecide.session import materialize, shared_dir

SPEC = md.FeatureSpec()
SELECTED_MODEL = "forest"


def model_rows(m: MartInputs) -> DataFrame:
    """Modelling population with calendar, history and patient features and the label y."""
    visits = materialize(m.eligible_appointments(), "visits")
    known = mart.eligible_population(visits, m.raw.dim_patient).withColumns(ft.calendar_columns())
    return known.join(ft.history_features(visits), "appointment_id").select(
        "appointment_id", "appointment_date", "extra_reminder", *SPEC.categorical, *SPEC.numeric, "y")


def train_no_show(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> dict[str, str]:
    """Split by time, fit both models, and write every artefact to ``out_dir``."""
    m = MartInputs(spark, data_dir)
    kept = model_rows(m).persist()
    rows = ft.temporal_split(kept)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    scaler, fitted = md.fit_models(train, SPEC, seed=seed)
    paths = {name: os.path.join(out_dir, name) for name in
             ("models", "split_summary", "holdout", "metrics", "importances", "selection", "scaler")}
    for fam, model in fitted.items():
        model.write().overwrite().save(os.path.join(paths["models"], fam))
    save_scaler(spark, scaler, paths["scaler"])
    (rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").alias("positives"),
                               F.min("appointment_date").alias("first_date"), F.max("appointment_date").alias("last_date"))
     .write.mode("overwrite").parquet(paths["split_summary"]))
    holdout = None
    for fam, model in fitted.items():
        part = md.predict(model, scaler, test, SPEC).select(
            "appointment_id", "appointment_date", F.lit(fam).alias("model"), F.col("y").cast("int").alias("y"),
            F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(1.0)).alias("p"))
        holdout = part if holdout is None else holdout.unionByName(part)
    holdout.write.mode("overwrite").parquet(paths["holdout"])
    written = spark.read.parquet(paths["holdout"])
    ev.classification_metrics(written).write.mode("overwrite").parquet(paths["metrics"])
    imps = md.forest_importances(fitted["forest"], SPEC, md.ForestParams().importances)
    spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(imps)],
                          "rank int, feature string, importance double").write.mode("overwrite").parquet(
        paths["importances"])
    spark.createDataFrame([(SELECTED_MODEL, seed)], "model string, seed int").write.mode("overwrite").parquet(
        paths["selection"])
    kept.unpersist()
    return paths


def no_show_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out no-show probabilities of the logistic and forest models (artefacts written alongside)."""
    paths = train_no_show(spark, data_dir, shared_dir(spark, "no-show-models"))
    return spark.read.parquet(paths["holdout"])


def seed_stability(spark: SparkSession, data_dir: str, seeds=(41, 42, 43, 44, 45)) -> DataFrame:
    """Hold-out AUC, Brier and average precision across refits under five seeds."""
    m = MartInputs(spark, data_dir)
    kept = model_rows(m).persist()
    rows = ft.temporal_split(kept)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    ready = md.TrainingRows.of(train, SPEC)
    fits = [(fam, seed) for seed in seeds for fam in ("logistic", "forest")]
    results = None
    for (fam, seed), model in zip(fits, ready.fit_all(fits)):
        part = md.predict(model, ready.scaler, test, SPEC).select(
            "appointment_id", F.lit(fam).alias("model"), F.lit(seed).alias("seed"), "y", "p")
        results = part if results is None else results.unionByName(part)
    ready.release()
    out = shared_dir(spark, "seed-stability")
    results.write.mode("overwrite").parquet(out)
    metrics = ev.classification_metrics(spark.read.parquet(out), by=("model", "seed"))
    long = metrics.select("model", F.explode(F.array(
        F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("v")),
        F.struct(F.lit("brier").alias("metric"), F.col("brier").alias("v")),
        F.struct(F.lit("ap").alias("metric"), F.col("ap").alias("v")))).alias("m")).select("model", "m.*")
    kept.unpersist()
    return long.groupBy("model", "metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
                                               F.min("v").alias("min"), F.max("v").alias("max"))


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hold-out appointment and feature: the forest's exact decision-path contribution.

    The forest is fitted on the training rows and saved; contributions of a
    categorical's one-hot slots are summed under the categorical's name, and
    base_value plus a row's contributions equals its predicted probability.
    """
    m = MartInputs(spark, data_dir)
    rows = ft.temporal_split(materialize(model_rows(m), "model-rows"))
    scaler, fitted = md.fit_models(rows.filter(F.col("split") == "train"), SPEC, families=("forest",))
    model = fitted["forest"]
    out = shared_dir(spark, "forest-attributions")
    model.write().overwrite().save(out)
    feats = model.transform(md.prepare(rows.filter(F.col("split") == "test"), SPEC, scaler))
    groups = [name.split("=")[0] for name in md.feature_names(model, SPEC)]
    return att.tree_attributions(spark, model, out, feats, groups)


def appointment_features(m: MartInputs) -> DataFrame:
    """Model features and label y of all current appointments, of any status, written once for fitting and scoring.

    Patient attributes come by a left join (unknown patients encode as
    zeros); history counts only strictly earlier eligible appointments, so
    upcoming or cancelled appointments receive features without adding to
    anyone's history.  ``eligible`` marks the rows of the modelling population.
    Rows of like features lie together: they take like paths through a
    forest's trees, which is faster to fit and to score.
    """
    appts = materialize(m.appointments.select(
        "appointment_id", "patient_id", "provider_id", "specialty_id", "booking_channel_id", "coverage_id",
        "appointment_status_id", "appointment_date", "appointment_start", "booking_date", "booking_ts",
        "reminder_sent"), "appointments")
    seen = F.col("appointment_status_id").isin(ATTENDED, NO_SHOW)
    hist = ft.history_features(appts.withColumn("counts", seen.cast("int")), counts="counts")
    patients = m.raw.dim_patient.select("patient_id", "age_band", "sex", F.lit(True).alias("known"))
    feats = (appts.withColumns(ft.calendar_columns()).join(patients, "patient_id", "left").join(hist, "appointment_id")
             .select("appointment_id", "appointment_date", *SPEC.categorical, *SPEC.numeric,
                     (seen & F.col("known").isNotNull()).alias("eligible"),
                     (F.col("appointment_status_id") == NO_SHOW).cast("int").alias("y")))
    return materialize(feats.sortWithinPartitions("booking_channel_id", "hour", "lead_days"), "appointment-features")


def score_appointments(model: PipelineModel, scaler: md.Scaler, feats: DataFrame,
                       history_means: DataFrame) -> DataFrame:
    """Probability and risk band per appointment with a fitted model.

    Rows without patient (or provider) history take the training mean of
    the patient (or provider) history features, given as a one-row table.
    """
    scored = md.predict(model, scaler, fill_history(feats, history_means), SPEC)
    p = F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(1.0))
    return scored.select("appointment_id", p.alias("p")).withColumn("band", band("p"))


def fill_history(feats: DataFrame, history_means: DataFrame) -> DataFrame:
    """``feats`` with all three history features of an unknown patient or provider history set to their means."""
    return feats.crossJoin(F.broadcast(history_means)).withColumns({
        c: F.when(F.col(f"{c.split('_')[0]}_prior_count") > 0, F.col(c).cast("double")).otherwise(F.col(f"_m_{c}"))
        for c in ft.HISTORY_COLUMNS})


def history_means(rows: DataFrame) -> DataFrame:
    """One-row table of each history feature's mean over ``rows``."""
    return rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in ft.HISTORY_COLUMNS])


def save_scaler(spark: SparkSession, scaler: md.Scaler, path: str) -> None:
    spark.createDataFrame([(c, scaler.means[c], scaler.stds[c]) for c in scaler.means],
                          "feature string, mean double, std double").write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> md.Scaler:
    rows = spark.read.parquet(path).collect()
    return md.Scaler({r.feature: r.mean for r in rows}, {r.feature: r.std for r in rows})


def band(p: str = "p"):
    return F.when(F.col(p) >= 0.30, "high").when(F.col(p) >= 0.15, "medium").otherwise("low")


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment and feature, a linear model's log-odds contribution against the background mean.

    The model is fixed: lead_days 0.025, hour 0.04, booking_hour -0.01,
    weekday 0.03 per unit, over the calendar features of current attended
    and no-show appointments.
    """
    coefs = {"lead_days": 0.025, "hour": 0.04, "booking_hour": -0.01, "weekday": 0.03}
    m = MartInputs(spark, data_dir)
    rows = ft.calendar_features(m.eligible_appointments())
    return md_linear(rows, coefs)


def md_linear(rows: DataFrame, coefs: dict[str, float]) -> DataFrame:
    """coefficient · (value − background mean) per row and feature, in log-odds."""
    means = rows.agg(*[F.avg(F.col(f).cast("double")).alias(f"_m_{f}") for f in coefs])
    long = rows.crossJoin(F.broadcast(means)).select("appointment_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"),
                 (F.lit(c) * (F.col(f).cast("double") - F.col(f"_m_{f}"))).alias("contribution"))
        for f, c in coefs.items()])).alias("a"))
    return long.select("appointment_id", "a.*")


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global importance (top 15 features) and each appointment's 12 largest contributions."""
    a = linear_attributions(spark, data_dir).withColumn("_abs", F.abs("contribution"))
    glob = a.groupBy("feature").agg(F.avg("_abs").alias("importance"))
    g = top_k(glob.withColumn("_all", F.lit(0)), ["_all"], [F.desc("importance"), F.asc("feature")], 15).select(
        F.lit(None).cast("string").alias("appointment_id"), "feature", F.col("rank").cast("int").alias("rank"),
        "importance")
    per = top_k(a, ["appointment_id"], [F.desc("_abs"), F.asc("feature")], 12).select(
        "appointment_id", "feature", F.col("rank").cast("int").alias("rank"), F.col("_abs").alias("importance"))
    return g.unionByName(per)


def patient_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """K-means segments of the modelling rows (k 2-5 by silhouette), profiled per segment."""
    rows = model_rows(MartInputs(spark, data_dir)).persist()
    prepared = md.prepare(rows, SPEC, md.Scaler.fit(rows, SPEC.numeric))
    indexer = StringIndexer(inputCols=[f"_s_{c}" for c in SPEC.categorical],
                            outputCols=[f"_i_{c}" for c in SPEC.categorical], handleInvalid="keep").fit(prepared)
    sizes = [len(labels) for labels in indexer.labelsArray]
    width, positions = sum(sizes), []
    for i, c in enumerate(SPEC.categorical):
        index = F.col(f"_i_{c}").cast("int")
        positions.append(F.when(index < sizes[i], index + sum(sizes[:i])).otherwise(width))
    points = indexer.transform(prepared).select(
        "appointment_id", F.array(*positions).alias("levels"), F.array(*[f"_z_{c}" for c in SPEC.numeric]).alias("values"))
    k, summary, labelled = clusters.kmeans_segments(points, "levels", "values", width)
    out_dir = out_dir or shared_dir(spark, "segments")
    kept = rows.select("appointment_id", "appointment_date", "y", "lead_days", "booking_channel_id")
    labelled.join(kept, "appointment_id").write.mode("overwrite").parquet(os.path.join(out_dir, "labels"))
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "choose_k"))
    rows.unpersist()
    lab = spark.read.parquet(os.path.join(out_dir, "labels"))
    total = lab.agg(F.count(F.lit(1)).alias("_t"))
    modes = (lab.filter(F.col("booking_channel_id").isNotNull()).groupBy("segment", "booking_channel_id")
             .agg(F.count(F.lit(1)).alias("_c"))
             .groupBy("segment").agg(F.min_by("booking_channel_id", F.struct(-F.col("_c"), F.col("booking_channel_id")))
                                     .alias("modal_channel")))
    prof = lab.groupBy("segment").agg(F.count(F.lit(1)).alias("size"), F.avg("y").alias("prevalence"),
                                      F.avg("lead_days").alias("mean_lead_days"))
    return (prof.crossJoin(total).join(modes, "segment", "left")
            .select(F.col("segment").cast("int").alias("segment"), F.col("size").cast("bigint").alias("size"),
                    (F.col("size") / F.col("_t")).alias("share"), "prevalence", "mean_lead_days",
                    F.col("modal_channel").cast("int").alias("modal_channel")))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand agreement between channel, lead-band and specialty labelings of the modelling rows."""
    m = MartInputs(spark, data_dir)
    lead = ft.calendar_features(m.appointments).select("appointment_id", "lead_days")
    rows = (m.eligible.join(lead, "appointment_id")
            .select(F.coalesce(F.col("booking_channel_id"), F.lit(0)).alias("A"),
                    mart.lead_band(F.col("lead_days")).alias("B"), F.col("specialty_id").alias("C")))
    out = None
    for pair, (a, b) in {"AB": ("A", "B"), "AC": ("A", "C"), "BC": ("B", "C")}.items():
        part = md.adjusted_rand(rows, a, b).select(F.lit(pair).alias("pair"), "ari")
        out = part if out is None else out.unionByName(part)
    mean = out.agg(F.avg("ari").alias("_m"))
    return out.crossJoin(mean).select("pair", "ari", (F.col("_m") >= 0.7).alias("stable"))


def train_uplift(spark: SparkSession, data_dir: str, out_dir: str, seed: int = 42) -> dict[str, str]:
    """Two-model uplift per family on the reminder trial: control and treated fits, p0 − p1 on the test rows."""
    m = MartInputs(spark, data_dir)
    kept = model_rows(m).persist()
    rows = ft.temporal_split(kept)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    paths = {"models": os.path.join(out_dir, "models"), "predictions": os.path.join(out_dir, "predictions"),
             "selection": os.path.join(out_dir, "selection")}
    arms = []
    for arm, s in ((0, seed), (1, seed + 1)):
        part = train.filter(F.col("extra_reminder") == arm)
        if part.count() < 20:
            raise ValueError(f"uplift arm {arm} has fewer than 20 training rows")
        arms.append(md.fit_models(part, SPEC, seed=s))
    preds = None
    for fam in ("logistic", "forest"):
        for arm, (_, fitted) in enumerate(arms):
            fitted[fam].write().overwrite().save(os.path.join(paths["models"], f"{fam}_arm{arm}"))
        p0 = md.predict(arms[0][1][fam], arms[0][0], test, SPEC, "p0").select("appointment_id", "p0")
        p1 = md.predict(arms[1][1][fam], arms[1][0], test, SPEC, "p1").select("appointment_id", "p1")
        part = p0.join(p1, "appointment_id").select("appointment_id", F.lit(fam).alias("family"), "p0", "p1",
                                                     (F.col("p0") - F.col("p1")).alias("uplift"))
        preds = part if preds is None else preds.unionByName(part)
    preds.write.mode("overwrite").parquet(paths["predictions"])
    written = spark.read.parquet(paths["predictions"])
    truth = (ev.latest_scores(m.raw.appointment_scores, require=("true_benefit",))
             .groupBy("appointment_id").agg(F.first("true_benefit").alias("b")))
    q = uplift.qini(written.join(truth, "appointment_id").withColumnRenamed("family", "model"))
    best = q.agg(F.max_by("model", F.struct("qini", (F.col("model") == "forest").cast("int"))).alias("family"))
    best.write.mode("overwrite").parquet(paths["selection"])
    kept.unpersist()
    return paths


def uplift_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test appointment and family: p0, p1, uplift = p0 − p1, and whether the family was selected."""
    paths = train_uplift(spark, data_dir, shared_dir(spark, "uplift-models"))
    chosen = spark.read.parquet(paths["selection"])
    return (spark.read.parquet(paths["predictions"]).crossJoin(F.broadcast(chosen.withColumnRenamed("family", "_sel")))
            .withColumn("selected", F.coalesce(F.col("family") == F.col("_sel"), F.lit(False))).drop("_sel"))


def segment_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the patient segments, fitted once on all rows, in every later date window against the first."""
    out = shared_dir(spark, "segments")
    patient_segmentation(spark, data_dir, out)
    labels = spark.read.parquet(os.path.join(out, "labels"))
    return monitor.share_drift(monitor.assign_windows(labels), "segment")


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette, inertia and cluster sizes for each k tried by the patient segmentation."""
    out = shared_dir(spark, "segments")
    patient_segmentation(spark, data_dir, out)
    return spark.read.parquet(os.path.join(out, "choose_k")).orderBy("k")
