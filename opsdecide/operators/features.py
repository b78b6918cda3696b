"""Model features: calendar parts, visit history and the temporal train/test split.

History features are computed without a window over a whole patient or
provider: one provider (a shared telehealth pool) can hold a large share of
all visits.  Visits are first counted per (entity, start time) slot, running
totals run over those slots, and only visits that share one slot are ordered
among themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.functions.columns import NO_SHOW, lead_days


def calendar_columns() -> dict[str, Column]:
    """Start hour, booking hour (0 if unknown), weekday (Mon = 0), month and lead days (floored at 0)."""
    return {
        "hour": F.hour("appointment_start"),
        "booking_hour": F.coalesce(F.hour("booking_ts"), F.lit(0)),
        "weekday": F.weekday("appointment_date"),
        "month": F.month("appointment_date"),
        "lead_days": lead_days(),
    }


def calendar_features(appts: DataFrame) -> DataFrame:
    """The calendar columns of every appointment."""
    return appts.select("appointment_id", *[c.alias(name) for name, c in calendar_columns().items()])


def _prior_counts(rows: DataFrame, entity: str, flag: Column, prefix: str, weight: Column | None = None
                  ) -> DataFrame:
    """Strictly earlier visit and no-show counts per row of the same entity.

    Order is (appointment_date, appointment_start, appointment_id).  Slots
    are (entity, date, start); the running totals over slots come from a
    window over the slot table, whose size per entity is bounded by the
    number of distinct start times, and ties inside a slot are ordered by id.
    """
    w = F.lit(1) if weight is None else weight
    keyed = rows.filter(F.col(entity).isNotNull()).select(
        "appointment_id", entity, "appointment_date", "appointment_start", w.alias("_c"), (flag * w).alias("_f"))
    slots = keyed.groupBy(entity, "appointment_date", "appointment_start").agg(
        F.sum("_c").alias("_sc"), F.sum("_f").alias("_sf"))
    before = (Window.partitionBy(entity).orderBy("appointment_date", "appointment_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.select(entity, "appointment_date", "appointment_start",
                         F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_pc"),
                         F.coalesce(F.sum("_sf").over(before), F.lit(0)).alias("_pf"))
    within = (Window.partitionBy(entity, "appointment_date", "appointment_start").orderBy("appointment_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    inslot = keyed.select("appointment_id", entity, "appointment_date", "appointment_start",
                          F.coalesce(F.sum("_c").over(within), F.lit(0)).alias("_ic"),
                          F.coalesce(F.sum("_f").over(within), F.lit(0)).alias("_if"))
    j = inslot.join(slots, [entity, "appointment_date", "appointment_start"], "inner")
    count = (F.col("_pc") + F.col("_ic")).cast("int")
    noshow = (F.col("_pf") + F.col("_if")).cast("int")
    return j.select("appointment_id", count.alias(f"{prefix}_prior_count"),
                    noshow.alias(f"{prefix}_prior_no_show"),
                    F.when(count > 0, noshow / count).otherwise(0.0).alias(f"{prefix}_prior_rate"))


def history_features(eligible: DataFrame, entities: Sequence[tuple[str, str]] = (("patient_id", "patient"),
                                                                              ("provider_id", "provider")),
                     counts: str | None = None) -> DataFrame:
    """Prior visit and no-show counts and rates per patient and provider, plus is_repeat.

    ``eligible`` holds attended and no-show appointments; rows with a NULL
    entity have no history (zeros).  With ``counts``, only rows where that
    0/1 column is 1 count as history; the others (such as upcoming
    appointments being scored) only receive features.
    """
    flag = (F.col("appointment_status_id") == NO_SHOW).cast("int")
    weight = None if counts is None else F.col(counts).cast("int")
    out = eligible.select("appointment_id")
    cols = []
    for entity, prefix in entities:
        prior = _prior_counts(eligible, entity, flag, prefix, weight)
        out = out.join(prior, "appointment_id", "left")
        cols += [F.coalesce(F.col(f"{prefix}_prior_count"), F.lit(0)).alias(f"{prefix}_prior_count"),
                 F.coalesce(F.col(f"{prefix}_prior_no_show"), F.lit(0)).alias(f"{prefix}_prior_no_show"),
                 F.coalesce(F.col(f"{prefix}_prior_rate"), F.lit(0.0)).alias(f"{prefix}_prior_rate")]
    out = out.select("appointment_id", *cols)
    return out.withColumn("is_repeat", (F.col("patient_prior_count") > 0).cast("int"))


HISTORY_COLUMNS = ("patient_prior_count", "patient_prior_no_show", "patient_prior_rate",
                   "provider_prior_count", "provider_prior_no_show", "provider_prior_rate")


def fill_history_defaults(rows: DataFrame, reference: DataFrame, has_history: Column) -> DataFrame:
    """Rows without history take the mean of each history feature over ``reference`` (one broadcast row)."""
    means = reference.agg(*[F.avg(c).alias(f"_m_{c}") for c in HISTORY_COLUMNS])
    out = rows.crossJoin(F.broadcast(means))
    for c in HISTORY_COLUMNS:
        out = out.withColumn(c, F.when(has_history, F.col(c).cast("double")).otherwise(F.col(f"_m_{c}")))
    return out.drop(*[f"_m_{c}" for c in HISTORY_COLUMNS])


def temporal_cutoff(df: DataFrame, date: str = "appointment_date", test_ratio: float = 0.2) -> DataFrame:
    """One-row table with the cutoff date over the sorted distinct dates.

    With D distinct dates (at least 3), the cutoff is the date at 0-based
    index min(max(1, floor(D·(1 - ratio)) - 1), D - 2).  Distinct dates are
    bounded by the calendar, so ranking them is cheap.
    """
    dates = df.select(F.col(date).alias("_d")).distinct()
    ranked = dates.withColumn("_i", F.row_number().over(Window.orderBy("_d")) - 1)
    d = dates.agg(F.count(F.lit(1)).alias("_ndates"))
    idx = F.least(F.greatest(F.lit(1), F.floor(F.col("_ndates") * (1 - test_ratio)).cast("int") - 1),
                  F.col("_ndates") - 2)
    return (ranked.crossJoin(d).filter(F.col("_i") == idx)
            .select(F.col("_d").alias("cutoff"), F.col("_ndates").alias("distinct_dates")))


def temporal_split(df: DataFrame, date: str = "appointment_date", test_ratio: float = 0.2) -> DataFrame:
    """Mark each row train (date <= cutoff) or test; raises if there are under 3 distinct dates."""
    cut = temporal_cutoff(df, date, test_ratio).collect()
    if not cut or cut[0]["distinct_dates"] < 3:
        raise ValueError("temporal split needs at least 3 distinct dates")
    cutoff = cut[0]["cutoff"]
    return (df.withColumn("split", F.when(F.col(date) <= F.lit(cutoff), "train").otherwise("test"))
            .withColumn("cutoff", F.lit(cutoff)))
