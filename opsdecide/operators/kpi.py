"""KPI aggregations and billing reconciliation over the current mart.

Conventions: no-show rate = no-shows / (attended + no-shows); cancellation
rate = cancelled / all; both NULL on a zero denominator.  Revenue excludes
VOID lines.  Aggregations that meet billing lines aggregate the lines by
appointment first, so a join never fans out line rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdecide.functions.columns import (
    ATTENDED,
    CANCELLED,
    NO_SHOW,
    PAID,
    PENDING,
    ISSUED,
    VOID,
    count_if,
    exact_ratio,
    month_start,
    week_start,
)
from opsdecide.operators.mart import code_table

MONEY = "decimal(18,2)"


def status_counts() -> list[Column]:
    s = F.col("appointment_status_id")
    return [
        F.count(F.lit(1)).alias("total"),
        count_if(s == ATTENDED).alias("attended"),
        count_if(s == CANCELLED).alias("cancelled"),
        count_if(s == NO_SHOW).alias("no_show"),
    ]


def with_rates(df: DataFrame, places: int | None = 4) -> DataFrame:
    return (df.withColumn("no_show_rate", exact_ratio("no_show", F.col("attended") + F.col("no_show"), places))
              .withColumn("cancellation_rate", exact_ratio("cancelled", "total", places)))


def money_sum(cond: Column | None = None, amount: str = "line_amount") -> Column:
    """Sum of amounts as DECIMAL(18,2), 0 when no row qualifies."""
    a = F.col(amount) if cond is None else F.when(cond, F.col(amount))
    return F.coalesce(F.sum(a), F.lit(0)).cast(MONEY)


def daily_kpis(appts: DataFrame, places: int | None = 4) -> DataFrame:
    """Per appointment date: counts by status and both rates (days without rows are absent)."""
    return with_rates(appts.groupBy("appointment_date").agg(*status_counts()), places)


def lines_by_appointment(lines: DataFrame) -> DataFrame:
    """Billing lines summed per appointment id: amounts by status and line count."""
    s = F.col("billing_status_id")
    return (lines.filter(F.col("appointment_id").isNotNull())
            .groupBy("appointment_id").agg(
                money_sum(s == ISSUED).alias("revenue_issued"),
                money_sum(s == PENDING).alias("revenue_pending"),
                money_sum(s == PAID).alias("revenue_paid"),
                money_sum(s == VOID).alias("revenue_void"),
                money_sum(s != VOID).alias("revenue_non_void"),
                F.count(F.lit(1)).alias("line_count"),
                count_if(s == PENDING).alias("pending_lines"),
            ))


def revenue_bridge(appts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per current appointment: billed amounts by status, line count and reconciliation bucket.

    Buckets, first match: attended without lines ATTENDED_NO_BILLING; attended
    with a pending line ATTENDED_WITH_PENDING; attended ATTENDED_WITH_BILLING
    (a void-only visit lands here); any other status NOT_APPLICABLE.
    """
    per = lines_by_appointment(lines)
    zero = F.lit(0).cast(MONEY)
    joined = appts.select("appointment_id", "appointment_date", "specialty_id", "provider_id",
                          "appointment_status_id").join(per, "appointment_id", "left")
    n = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    attended = F.col("appointment_status_id") == ATTENDED
    bucket = (F.when(attended & (n == 0), "ATTENDED_NO_BILLING")
              .when(attended & (F.coalesce(F.col("pending_lines"), F.lit(0)) > 0), "ATTENDED_WITH_PENDING")
              .when(attended, "ATTENDED_WITH_BILLING")
              .otherwise("NOT_APPLICABLE"))
    return joined.select(
        "appointment_id", "appointment_date", "specialty_id", "provider_id", "appointment_status_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("revenue_issued", "revenue_pending", "revenue_paid", "revenue_void", "revenue_non_void")],
        n.alias("line_count"),
        bucket.alias("bucket"),
    )


def monthly_kpis(appts: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Counts by appointment month and ``key``, beside non-void revenue billed that month.

    Revenue follows the billing month and the key of the line's appointment.
    Both sides are aggregated to (month, key) before the join.
    """
    counts = with_rates(appts.groupBy(month_start("appointment_date").alias("month"), key)
                        .agg(*status_counts()))
    billed = (lines.filter(F.col("billing_status_id") != VOID)
              .select("appointment_id", "billing_date", "line_amount")
              .join(appts.select("appointment_id", key), "appointment_id", "inner")
              .groupBy(month_start("billing_date").alias("month"), key)
              .agg(F.sum("line_amount").alias("revenue")))
    return (counts.join(billed, ["month", key], "left")
            .withColumn("revenue", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY)))


def monthly_kpis_by_specialty(appts: DataFrame, lines: DataFrame, specialty: DataFrame) -> DataFrame:
    out = monthly_kpis(appts, lines, "specialty_id").join(
        code_table(specialty.select("specialty_id", "specialty_name")), "specialty_id", "inner")
    return out.select("month", "specialty_id", "specialty_name", "total", "attended", "cancelled",
                      "no_show", "no_show_rate", "revenue")


def monthly_kpis_by_provider(appts: DataFrame, lines: DataFrame, provider: DataFrame) -> DataFrame:
    out = monthly_kpis(appts, lines, "provider_id").join(
        provider.select("provider_id", "provider_label", "primary_specialty_id"), "provider_id", "inner")
    return out.select("month", "provider_id", "provider_label", "primary_specialty_id", "total",
                      "attended", "cancelled", "no_show", "no_show_rate", "revenue")


def executive_kpis(appts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: counts, unrounded rates, revenue of these appointments and the unbilled gap.

    unbilled_value = unbilled attended visits x mean non-void revenue of the
    attended visits that have lines (0 if there are none).
    """
    per = lines_by_appointment(lines)
    j = appts.select("appointment_id", "appointment_status_id").join(per, "appointment_id", "left")
    attended = F.col("appointment_status_id") == ATTENDED
    has_lines = F.col("line_count").isNotNull()
    row = j.agg(
        *status_counts(),
        money_sum(None, "revenue_non_void").alias("revenue"),
        count_if(attended & ~has_lines).alias("unbilled_attended"),
        F.avg(F.when(attended & has_lines, F.col("revenue_non_void").cast("double"))).alias("_mean_billed"),
    )
    return with_rates(row, None).select(
        "total", "attended", "cancelled", "no_show", "no_show_rate", "cancellation_rate", "revenue",
        "unbilled_attended",
        (F.col("unbilled_attended") * F.coalesce(F.col("_mean_billed"), F.lit(0.0))).alias("unbilled_value"),
    )


def no_show_by_segment(appts: DataFrame, segment: DataFrame, key: str = "specialty_id",
                       label: str = "specialty_name", min_n: int = 5) -> DataFrame:
    """Attended, no-shows and no-show rate per segment with at least ``min_n`` eligible rows."""
    s = F.col("appointment_status_id")
    agg = (appts.filter(s.isin(ATTENDED, NO_SHOW))
           .groupBy(key).agg(count_if(s == ATTENDED).alias("attended"), count_if(s == NO_SHOW).alias("no_show")))
    out = (agg.join(code_table(segment.select(key, label)), key, "inner")
           .groupBy(label).agg(F.sum("attended").cast("bigint").alias("attended"),
                               F.sum("no_show").cast("bigint").alias("no_show"))
           .withColumn("eligible", F.col("attended") + F.col("no_show"))
           .filter(F.col("eligible") >= min_n)
           .withColumn("no_show_rate", exact_ratio("no_show", "eligible", 4)))
    return out.select(label, "attended", "no_show", "eligible", "no_show_rate")


def cancellations_by_channel(appts: DataFrame, channel: DataFrame) -> DataFrame:
    """Total, cancelled and cancellation rate per channel, most cancellations first."""
    s = F.col("appointment_status_id")
    agg = appts.groupBy("booking_channel_id").agg(F.count(F.lit(1)).alias("total"),
                                                   count_if(s == CANCELLED).alias("cancelled"))
    return (agg.join(code_table(channel.select("booking_channel_id", "channel_code")), "booking_channel_id", "inner")
            .groupBy("channel_code").agg(F.sum("total").cast("bigint").alias("total"),
                                         F.sum("cancelled").cast("bigint").alias("cancelled"))
            .withColumn("cancellation_rate", exact_ratio("cancelled", "total", 4))
            .orderBy(F.col("cancelled").desc(), "channel_code"))


def attended_by_period(appts: DataFrame, grain: str = "week", by: Sequence[str] = ("provider_id",)) -> DataFrame:
    """Attended appointments per period (day, ISO week starting Monday, or month) and keys."""
    d = F.col("appointment_date")
    period = {"day": d, "week": week_start(d), "month": month_start(d)}[grain]
    name = {"day": "day", "week": "week_start", "month": "month"}[grain]
    return (appts.filter(F.col("appointment_status_id") == ATTENDED)
            .groupBy(period.alias(name), *by).agg(F.count(F.lit(1)).alias("attended")))


def billed_by_month(lines: DataFrame) -> DataFrame:
    """Non-void revenue per billing month, all lines (any appointment id or currency)."""
    return (lines.groupBy(month_start("billing_date").alias("month"))
            .agg(F.round(money_sum(F.col("billing_status_id") != VOID), 2).cast(MONEY).alias("revenue")))


def reconciliation_summary(bridge: DataFrame, attended_only: bool = False) -> DataFrame:
    """Appointments and non-void revenue per reconciliation bucket, largest first."""
    b = bridge.filter(F.col("appointment_status_id") == ATTENDED) if attended_only else bridge
    return (b.groupBy("bucket").agg(F.count(F.lit(1)).alias("appointments"),
                                    F.round(F.sum("revenue_non_void"), 2).cast(MONEY).alias("revenue"))
            .orderBy(F.col("appointments").desc(), "bucket"))


def unbilled_detail(appts: DataFrame, lines: DataFrame, specialty: DataFrame, provider: DataFrame,
                    channel: DataFrame) -> DataFrame:
    """Attended appointments with no billing line at all (void lines count as lines)."""
    billed_ids = lines.select("appointment_id").filter(F.col("appointment_id").isNotNull())
    return (appts.filter(F.col("appointment_status_id") == ATTENDED)
            .join(billed_ids, "appointment_id", "left_anti")
            .join(code_table(specialty.select("specialty_id", "specialty_name")), "specialty_id", "left")
            .join(provider.select("provider_id", "provider_label"), "provider_id", "left")
            .join(code_table(channel.select("booking_channel_id", "channel_code")), "booking_channel_id", "left")
            .select("appointment_id", "appointment_date", "specialty_name", "provider_label", "channel_code")
            .orderBy("appointment_date", "appointment_id"))


def attended_vs_billed(appts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per appointment month: attended count and non-void revenue of those visits, any billing date."""
    per = (lines.filter(F.col("billing_status_id") != VOID).groupBy("appointment_id")
           .agg(F.sum("line_amount").alias("rev")))
    return (appts.filter(F.col("appointment_status_id") == ATTENDED)
            .select("appointment_id", "appointment_date").join(per, "appointment_id", "left")
            .groupBy(month_start("appointment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("attended"), money_sum(None, "rev").alias("revenue")))


FALLBACK_REVENUE = 12500.0


def avg_revenue_per_appointment(appts: DataFrame, lines: DataFrame,
                                fallback: float = FALLBACK_REVENUE) -> DataFrame:
    """Mean positive non-void revenue per billed appointment, or a fixed fallback."""
    per = (lines.filter(F.col("billing_status_id") != VOID)
           .join(appts.select("appointment_id"), "appointment_id", "inner")
           .groupBy("appointment_id").agg(F.sum("line_amount").alias("rev"))
           .filter(F.col("rev") > 0))
    m = per.agg(F.avg(F.col("rev").cast("double")).alias("m"))
    return m.select(F.coalesce(F.col("m"), F.lit(fallback)).alias("avg_revenue"),
                    F.when(F.col("m").isNull(), "fallback_constant").otherwise("billing").alias("source"))


def revenue_per_attended(appts: DataFrame, lines: DataFrame, start: str, end: str) -> DataFrame:
    """Revenue billed in [start, end] on attended visits / attended visits dated in the window."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    att = appts.filter(F.col("appointment_status_id") == ATTENDED).select("appointment_id", "appointment_date")
    n = att.agg(count_if(F.col("appointment_date").between(lo, hi)).alias("attended"))
    rev = (lines.filter((F.col("billing_status_id") != VOID) & F.col("billing_date").between(lo, hi))
           .join(att.select("appointment_id"), "appointment_id", "left_semi")
           .agg(money_sum().alias("revenue")))
    return n.crossJoin(rev).select(
        "attended", "revenue", exact_ratio(F.col("revenue"), "attended").alias("revenue_per_attended"))


def late_cancellation_rate(appts: DataFrame, by: Sequence[str] = ("specialty_id",),
                           hours: int = 24) -> DataFrame:
    """Share of cancellations made strictly less than ``hours`` before the start."""
    secs = F.unix_timestamp(F.col("appointment_start").cast("timestamp")) - \
        F.unix_timestamp(F.col("cancellation_ts").cast("timestamp"))
    late = F.col("cancellation_ts").isNotNull() & (secs < hours * 3600)
    return (appts.filter(F.col("appointment_status_id") == CANCELLED)
            .groupBy(*by).agg(F.count(F.lit(1)).alias("cancelled"), count_if(late).alias("late"))
            .withColumn("late_rate", exact_ratio("late", "cancelled")))


def occupancy_proxy(appts: DataFrame, capacity: int = 16) -> DataFrame:
    """Non-cancelled appointments per provider and day over a constant capacity (a proxy)."""
    return (appts.filter(F.col("appointment_status_id") != CANCELLED)
            .groupBy("provider_id", "appointment_date").agg(F.count(F.lit(1)).alias("booked"))
            .withColumn("occupancy_proxy", F.col("booked") / F.lit(float(capacity)))
            .withColumn("label", F.lit("proxy")))


def volume_mix(appts: DataFrame, by: str = "booking_channel_id", anchor: str = "booking_date") -> DataFrame:
    """Monthly count and share per level of ``by``, anchored on ``anchor``'s month."""
    counts = appts.groupBy(month_start(anchor).alias("period"), by).agg(F.count(F.lit(1)).alias("appointments"))
    totals = counts.groupBy("period").agg(F.sum("appointments").alias("_all"))
    return (counts.join(totals, "period", "inner")
            .withColumn("share", F.col("appointments") / F.col("_all")).drop("_all"))


def rate_matrix(appts: DataFrame, rows: Column | None = None, cols: str = "specialty_id") -> DataFrame:
    """Volume, no-show and cancellation rate per (weekday Mon = 1, specialty), unrounded."""
    r = rows if rows is not None else (F.weekday("appointment_date") + 1)
    agg = appts.groupBy(r.alias("weekday"), cols).agg(*status_counts())
    return with_rates(agg, None).select("weekday", cols, "total", "no_show_rate", "cancellation_rate")


def flat_table_kpis(visits: DataFrame) -> DataFrame:
    """Summary of a wide visit table: share per status, modal labels, revenue concentration.

    ``visits`` carries status_code, specialty_name, coverage_name, line_amount
    and billing_status_id, one row per (visit, line).
    """
    status = F.lower(F.trim(F.col("status_code")))
    base = visits.agg(
        F.count(F.lit(1)).alias("_rows"),
        count_if(status == "attended").alias("_att"),
        count_if(status == "cancelled").alias("_can"),
        count_if(status == "no_show").alias("_ns"),
        F.coalesce(F.sum(F.when(F.col("billing_status_id") != VOID, F.col("line_amount"))), F.lit(0))
        .cast(MONEY).alias("net_revenue"),
    )

    def modal(c: str) -> DataFrame:
        counts = visits.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        return counts.agg(F.min_by(F.col(c), F.struct(-F.col("n"), F.col(c))).alias(f"modal_{c.split('_')[0]}"))

    pos = F.when((F.col("line_amount") > 0) & (F.col("billing_status_id") != VOID), F.col("line_amount"))
    by_spec = visits.groupBy("specialty_name").agg(F.sum(pos).alias("pos"))
    share = by_spec.agg(F.max("pos").alias("_top"), F.sum("pos").alias("_tot")).select(
        F.when(F.col("_tot") > 0, (F.col("_top") / F.col("_tot")).cast("double")).alias("top_specialty_share"))

    def pct(c: str) -> Column:
        return F.when(F.col("_rows") > 0, 100.0 * F.col(c) / F.col("_rows"))

    return (base.crossJoin(modal("specialty_name")).crossJoin(modal("coverage_name")).crossJoin(share)
            .select(pct("_att").alias("attended_pct"), pct("_can").alias("cancelled_pct"),
                    pct("_ns").alias("no_show_pct"), "modal_specialty", "modal_coverage",
                    "net_revenue", "top_specialty_share"))
