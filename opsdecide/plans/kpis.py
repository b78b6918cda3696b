"""Runnable mart and KPI jobs over a data folder of raw extracts.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.operators import kpi, mart
from opsdecide.plans.context import MartInputs


def appointment_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched current appointments with labels and date keys."""
    return MartInputs(spark, data_dir).base


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar covering every day of the appointment span."""
    return mart.calendar_dim(MartInputs(spark, data_dir).raw.fact_appointment)


def flatten_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide visit table: current appointments with patient, provider and billing attributes."""
    m = MartInputs(spark, data_dir)
    return mart.flatten_visits(m.appointments, m.raw.dim_patient, m.raw.dim_provider, m.lines)


def slice_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spring 2024 slice of specialties 1 and 3 booked on channels 1 and 2, with line counts."""
    m = MartInputs(spark, data_dir)
    kept, kept_lines = mart.slice_appointments(m.appointments, m.lines, "2024-03-01", "2024-05-31",
                                               specialties=[1, 3], providers=[], channels=[1, 2])
    counts = kept_lines.groupBy("appointment_id").agg(F.countDistinct("billing_line_id").alias("line_count"))
    return (kept.join(counts, "appointment_id", "left")
            .select("appointment_id", "appointment_date", "specialty_id", "booking_channel_id",
                    "appointment_status_id",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count")))


def eligible_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended and no-show appointments with patient attributes and the no-show label."""
    return MartInputs(spark, data_dir).eligible.select(
        "appointment_id", "patient_id", "provider_id", "specialty_id", "booking_channel_id",
        "coverage_id", "age_band", "sex", "appointment_date", "label")


def segment_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead band, hour band, first-or-repeat visit and specialty of every eligible appointment."""
    m = MartInputs(spark, data_dir)
    return mart.segment_bins(m.current("patient_id", "specialty_id", "appointment_start", "booking_date"), m.raw.dim_specialty)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment date: status counts, no-show and cancellation rates."""
    return kpi.daily_kpis(MartInputs(spark, data_dir).current())


def monthly_kpis_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment month and specialty: counts, no-show rate, revenue billed that month."""
    m = MartInputs(spark, data_dir)
    return kpi.monthly_kpis_by_specialty(m.current("specialty_id"), m.lines, m.raw.dim_specialty)


def monthly_kpis_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment month and provider: counts, no-show rate, revenue billed that month."""
    m = MartInputs(spark, data_dir)
    return kpi.monthly_kpis_by_provider(m.current("provider_id"), m.lines, m.raw.dim_provider)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment billed amounts by status and the reconciliation bucket."""
    m = MartInputs(spark, data_dir)
    return kpi.revenue_bridge(m.current("provider_id", "specialty_id"), m.lines)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row executive summary of appointments, rates, revenue and the unbilled gap."""
    m = MartInputs(spark, data_dir)
    return kpi.executive_kpis(m.current(), m.lines)


def no_show_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show rate per specialty with at least five eligible visits."""
    m = MartInputs(spark, data_dir)
    return kpi.no_show_by_segment(m.current("specialty_id"), m.raw.dim_specialty)


def cancellations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and cancellation rate per booking channel."""
    m = MartInputs(spark, data_dir)
    return kpi.cancellations_by_channel(m.current("booking_channel_id"), m.raw.dim_booking_channel)


def attended_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended visits per provider per ISO week."""
    return kpi.attended_by_period(MartInputs(spark, data_dir).current("provider_id"), "week", ["provider_id"])


def billed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-void billed revenue per billing month."""
    return kpi.billed_by_month(MartInputs(spark, data_dir).lines)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments and revenue per reconciliation bucket."""
    m = MartInputs(spark, data_dir)
    return kpi.reconciliation_summary(kpi.revenue_bridge(m.current("provider_id", "specialty_id"), m.lines))


def unbilled_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended visits without any billing line."""
    m = MartInputs(spark, data_dir)
    r = m.raw
    return kpi.unbilled_detail(m.current("provider_id", "specialty_id", "booking_channel_id"), m.lines, r.dim_specialty, r.dim_provider, r.dim_booking_channel)


def attended_vs_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appointment month: attended visits and the revenue billed on them."""
    m = MartInputs(spark, data_dir)
    return kpi.attended_vs_billed(m.current(), m.lines)


def avg_revenue_per_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per billed appointment (the value of a recovered visit)."""
    m = MartInputs(spark, data_dir)
    return kpi.avg_revenue_per_appointment(m.current(), m.lines)


def revenue_per_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-half-2025 revenue on attended visits per attended visit."""
    m = MartInputs(spark, data_dir)
    return kpi.revenue_per_attended(m.current(), m.lines, "2025-01-01", "2025-06-30")


def late_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specialty, the share of cancellations made under 24 hours before the start."""
    return kpi.late_cancellation_rate(MartInputs(spark, data_dir).current("specialty_id", "appointment_start", "cancellation_ts"), ["specialty_id"], 24)


def occupancy_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day, booked non-cancelled visits over a capacity of 16."""
    return kpi.occupancy_proxy(MartInputs(spark, data_dir).current("provider_id"), 16)


def volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly channel mix anchored on the booking date."""
    return kpi.volume_mix(MartInputs(spark, data_dir).current("booking_channel_id", "booking_date"), "booking_channel_id", "booking_date")


def rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday by specialty matrix of volume and rates."""
    return kpi.rate_matrix(MartInputs(spark, data_dir).current("specialty_id"))


def flat_table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary KPIs of the wide visit table."""
    m = MartInputs(spark, data_dir)
    r = m.raw
    visits = (mart.flatten_visits(m.appointments, r.dim_patient, r.dim_provider, m.lines)
              .join(m.appointments.select("appointment_id", "specialty_id", "coverage_id"), "appointment_id")
              .join(mart.code_table(r.dim_appointment_status.select("appointment_status_id", "status_code")),
                    "appointment_status_id", "left")
              .join(mart.code_table(r.dim_specialty.select("specialty_id", "specialty_name")), "specialty_id", "left")
              .join(mart.code_table(r.dim_coverage.select("coverage_id", "coverage_name")), "coverage_id", "left"))
    return kpi.flat_table_kpis(visits)
