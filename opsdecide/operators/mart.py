"""The appointment mart: current versions, enrichment and population views.

The raw facts hold every delivered version of a row.  ``current_appointments``
and ``current_billing_lines`` keep one version per key; all mart views start
from them.  Both shuffle once on their key, a high-cardinality column, so no
task receives more than its share; a repeated key costs one extra row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.functions.columns import (
    ATTENDED,
    NO_SHOW,
    date_key,
    lead_days,
    month_start,
    parse_int_code,
    parse_text_timestamp,
)

APPOINTMENT_COLUMNS = [
    "appointment_id", "patient_id", "provider_id", "specialty_id", "coverage_id",
    "appointment_status_id", "booking_channel_id", "appointment_date", "appointment_start",
    "booking_date", "booking_ts", "cancellation_ts", "cancellation_reason_id",
    "reminder_sent", "extra_reminder", "updated_at",
]
BILLING_COLUMNS = [
    "billing_line_id", "appointment_id", "billing_date", "line_amount",
    "billing_status_id", "currency", "updated_at",
]


# Equally new versions of a row are told apart by these columns, in this order.
APPOINTMENT_TIES = [
    "appointment_date", "specialty_id", "booking_channel_id", "patient_id", "provider_id", "coverage_id",
    "appointment_start", "booking_date", "extra_reminder", "reminder_sent", "cancellation_reason_id",
    "cancellation_ts", "booking_ts",
]
BILLING_TIES = ["appointment_id", "billing_date", "billing_status_id", "currency"]


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                   ties: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the first row in ``order`` (newest first).

    Versions that tie on ``order`` are told apart by ``ties``, by default every
    other column, descending with NULLs last (the more complete version wins),
    so the choice is the same on every run and partitioning.
    """
    rest = [F.col(c).desc_nulls_last() for c in (df.columns if ties is None else ties) if c not in key]
    w = Window.partitionBy(*key).orderBy(*order, *rest)
    return df.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


def clean_appointments(raw: DataFrame) -> DataFrame:
    """Type the raw appointment text columns and add the month partition key."""
    typed = {"cancellation_ts": parse_text_timestamp("cancellation_ts"),
             "cancellation_reason_id": parse_int_code("cancellation_reason_id")}
    here = [c for c in APPOINTMENT_COLUMNS if c in raw.columns]
    return raw.select(*[typed.get(c, F.col(c)).alias(c) for c in here], month_start("appointment_date")
                      .alias("appointment_month"))


def newest_appointments(cleaned: DataFrame) -> DataFrame:
    """One row per appointment_id: latest updated_at, then higher status id."""
    return latest_version(cleaned, ["appointment_id"], [F.desc("updated_at"), F.desc("appointment_status_id")],
                          [c for c in APPOINTMENT_TIES if c in cleaned.columns])


def current_appointments(raw: DataFrame, columns: Sequence[str] = APPOINTMENT_COLUMNS) -> DataFrame:
    """The newest version of every appointment, cleaned.

    Of the columns that tell versions apart, those up to the last one in
    ``columns`` are read and shuffled: so reports on different columns see the
    same version.  Rows with NULL or orphan references are kept; the views
    decide what to drop.
    """
    last = max([APPOINTMENT_TIES.index(c) for c in columns if c in APPOINTMENT_TIES], default=0)
    read = ["appointment_id", "appointment_status_id", "updated_at", *APPOINTMENT_TIES[:last + 1]]
    return newest_appointments(clean_appointments(raw.select(*read)))


def newest_lines(lines: DataFrame) -> DataFrame:
    """One row per billing_line_id: latest updated_at, then larger amount."""
    return latest_version(lines, ["billing_line_id"], [F.desc("updated_at"), F.desc("line_amount")], BILLING_TIES)


def billing_lines(raw: DataFrame) -> DataFrame:
    """Billing lines with the month partition key."""
    return raw.select(*BILLING_COLUMNS, month_start("billing_date").alias("billing_month"))


def current_billing_lines(raw: DataFrame) -> DataFrame:
    """The newest version of every billing line."""
    return newest_lines(billing_lines(raw))


def code_table(df: DataFrame) -> DataFrame:
    """Mark a fixed-size code table (a handful of rows) for broadcast."""
    return F.broadcast(df)


def appointment_base(appts: DataFrame, status: DataFrame, specialty: DataFrame, coverage: DataFrame,
                     channel: DataFrame, provider: DataFrame, reason: DataFrame) -> DataFrame:
    """Enriched current appointments with labels and yyyyMMdd date keys.

    Inner joins on status, specialty, coverage, channel and provider drop rows
    whose id is NULL or unknown; the cancellation reason is left-joined.  The
    code tables are broadcast; the provider dimension grows with the data and
    is left to the planner's size check.
    """
    a = appts
    out = (a.join(code_table(status.select("appointment_status_id", "status_code")),
                  "appointment_status_id", "inner")
           .join(code_table(specialty.select("specialty_id", "specialty_name")), "specialty_id", "inner")
           .join(code_table(coverage.select("coverage_id", "coverage_name")), "coverage_id", "inner")
           .join(code_table(channel.select("booking_channel_id", "channel_code")), "booking_channel_id", "inner")
           .join(provider.select("provider_id", "provider_label"), "provider_id", "inner")
           .join(code_table(reason.select("cancellation_reason_id", "reason_code")),
                 "cancellation_reason_id", "left"))
    return out.select(
        "appointment_id", "patient_id", "provider_id", "provider_label", "specialty_id",
        "specialty_name", "coverage_name", "status_code", "channel_code", "reason_code",
        "appointment_date", "appointment_start", "booking_ts", "cancellation_ts",
        date_key("appointment_date").alias("appointment_date_key"),
        date_key("booking_date").alias("booking_date_key"),
        date_key(F.to_date("cancellation_ts")).alias("cancellation_date_key"),
    )


def calendar_dim(appts: DataFrame, date_col: str = "appointment_date") -> DataFrame:
    """One row per day of the span of ``date_col``: key, year, month, ISO week, weekday (Mon = 1)."""
    span = appts.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        (F.weekday("date") + 1).alias("day_of_week"),
    )


def flatten_visits(appts: DataFrame, patients: DataFrame, providers: DataFrame,
                   lines: DataFrame) -> DataFrame:
    """Wide visit table: one row per (appointment, billing line), unbilled visits kept."""
    return (appts.select("appointment_id", "appointment_date", "appointment_status_id",
                         "patient_id", "provider_id")
            .join(patients.select("patient_id", "age_band", "sex"), "patient_id", "left")
            .join(providers.select("provider_id", "provider_label"), "provider_id", "left")
            .join(lines.select("appointment_id", "billing_line_id", "line_amount", "billing_status_id"),
                  "appointment_id", "left")
            .select("appointment_id", "appointment_date", "appointment_status_id", "patient_id",
                    "age_band", "sex", "provider_id", "provider_label", "billing_line_id",
                    "line_amount", "billing_status_id"))


def slice_appointments(appts: DataFrame, lines: DataFrame, start: str | None = None,
                       end: str | None = None, specialties: Sequence[int] = (),
                       providers: Sequence[int] = (), channels: Sequence[int] = (),
                       date_col: str = "appointment_date") -> tuple[DataFrame, DataFrame]:
    """Dashboard slice: inclusive date range and IN-lists (an empty list does not restrict).

    Returns the surviving appointments and the billing lines cut to their ids
    by a semi join.  NULL values fail an IN test.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    for name, values in (("specialty_id", specialties), ("provider_id", providers),
                         ("booking_channel_id", channels)):
        if values:
            cond = cond & F.col(name).isin(list(values))
    kept = appts.filter(cond)
    kept_lines = lines.join(kept.select("appointment_id"), "appointment_id", "left_semi")
    return kept, kept_lines


def eligible_population(appts: DataFrame, patients: DataFrame) -> DataFrame:
    """Attended and no-show appointments with patient attributes; label = 1 for a no-show."""
    return (appts.filter(F.col("appointment_status_id").isin(ATTENDED, NO_SHOW))
            .join(patients.select("patient_id", "age_band", "sex"), "patient_id", "inner")
            .withColumn("label", (F.col("appointment_status_id") == NO_SHOW).cast("int")))


def lead_band(lead: Column) -> Column:
    return (F.when(lead <= 3, "0-3").when(lead <= 7, "4-7").when(lead <= 14, "8-14")
            .when(lead <= 30, "15-30").otherwise("31+"))


def hour_band(hour: Column) -> Column:
    return F.when(hour < 12, "8-11").when(hour < 15, "12-14").otherwise("15-17")


def first_visit_flags(eligible: DataFrame, entity: str = "patient_id") -> DataFrame:
    """'first' or 'repeat' per appointment of the eligible rows.

    A visit repeats if the same entity has an eligible appointment earlier in
    (appointment_date, appointment_start, appointment_id) order.  Only the
    entity's earliest visit is 'first', so this is a group-wise minimum and a
    join, not a window over a possibly huge entity.
    """
    order = F.struct("appointment_date", "appointment_start", "appointment_id")
    firsts = (eligible.filter(F.col(entity).isNotNull())
              .groupBy(entity).agg(F.min(order).alias("_first")))
    return (eligible.join(firsts, entity, "left")
            .withColumn("visit", F.when(F.col(entity).isNull() | (F.col("_first") == order), "first")
                        .otherwise("repeat"))
            .drop("_first"))


def segment_bins(appts: DataFrame, specialty: DataFrame) -> DataFrame:
    """Lead band, hour band, first-or-repeat visit and specialty name of eligible appointments."""
    eligible = appts.filter(F.col("appointment_status_id").isin(ATTENDED, NO_SHOW))
    flagged = first_visit_flags(eligible)
    lead = lead_days()
    return (flagged.join(code_table(specialty.select("specialty_id", "specialty_name")),
                         "specialty_id", "left")
            .select("appointment_id",
                    lead_band(lead).alias("lead_band"),
                    hour_band(F.hour("appointment_start")).alias("hour_band"),
                    "visit",
                    F.coalesce(F.col("specialty_name"), F.col("specialty_id").cast("string")).alias("specialty")))
