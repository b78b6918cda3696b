"""Runnable profiling and exploration jobs over the raw extracts.

These are the questions an analyst asks of any uploaded table -- how
complete it is, what its columns hold, where values stand out -- run here on
the booking and billing extracts as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import lead_days
from opsdecide.operators import findings, kpi
from opsdecide.operators import profile as pf
from opsdecide.plans.context import MartInputs
from opsdecide.sources.raw import Tables


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables(spark, data_dir).read(name)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attended and no-show appointments with flag = 1 for a no-show."""
    return MartInputs(spark, data_dir).eligible_appointments().withColumn("flag", F.col("y"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the billing lines."""
    return pf.profile_columns(_raw(spark, data_dir, "fact_billing_line"))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per appointment column, worst first."""
    return pf.null_report(_raw(spark, data_dir, "fact_appointment"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent values of each low-cardinality patient column."""
    return pf.top_values(_raw(spark, data_dir, "dim_patient"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing columns with most values outside the IQR fences."""
    return pf.iqr_outliers(_raw(spark, data_dir, "fact_billing_line"), ["line_amount", "billing_status_id"])


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing values more than three standard deviations from their column mean."""
    return pf.zscore_outliers(_raw(spark, data_dir, "fact_billing_line"), ["line_amount", "billing_status_id"])


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw cancellation-reason text, missing values included."""
    return pf.frequency_table(_raw(spark, data_dir, "fact_appointment"), "cancellation_reason_id")


def profile_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, null cells, duplicate rows and quality grade of the appointment extract."""
    return pf.profile_table(_raw(spark, data_dir, "fact_appointment"))


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based findings about the appointment extract."""
    return findings.profile_findings(_raw(spark, data_dir, "fact_appointment"))


def infer_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical type of each appointment column, judged on its values as text."""
    raw = _raw(spark, data_dir, "fact_appointment")
    return pf.infer_logical_types(raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns]))


def auto_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten plain findings about the appointment extract."""
    return findings.auto_insights(_raw(spark, data_dir, "fact_appointment"))


def largest_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 billing lines whose amount lies furthest from the mean."""
    return pf.largest_deviations(_raw(spark, data_dir, "fact_billing_line"), "line_amount",
                                 ["billing_line_id", "line_amount"], ["billing_line_id", "updated_at"])


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line amount and line count per billing status."""
    return pf.segment_means(_raw(spark, data_dir, "fact_billing_line"), "billing_status_id", "line_amount")


def compare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two largest groups of every patient and booking category, by mean lead days, start hour and revenue."""
    m = MartInputs(spark, data_dir)
    booking = ["specialty_id", "coverage_id", "booking_channel_id", "appointment_status_id"]
    appts = m.current("patient_id", "appointment_start", "booking_date", *booking)
    revenue = kpi.lines_by_appointment(m.lines).select("appointment_id", F.col("revenue_non_void").alias("revenue"))
    rows = (appts.join(revenue, "appointment_id", "left")
            .join(m.raw.dim_patient.select("patient_id", "age_band", "sex"), "patient_id", "left")
            .withColumns({"lead_days": lead_days(), "hour": F.hour("appointment_start"),
                          "revenue": F.coalesce("revenue", F.lit(0))}))
    return pf.compare_groups(rows, [*booking, "age_band", "sex"], ["lead_days", "hour", "revenue"])


def worst_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specialty with the highest no-show rate and its gap to the overall rate."""
    return pf.worst_segment(_flagged(spark, data_dir), "specialty_id", "flag", min_rows=5)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst booking channel by no-show rate, then the worst specialty within it."""
    return pf.drill_down(_flagged(spark, data_dir), "booking_channel_id", "specialty_id", "flag")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of billed line amounts."""
    return pf.histogram(_raw(spark, data_dir, "fact_billing_line"), "line_amount")


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed amount per quarter, busiest quarter flagged."""
    return pf.time_rollup(_raw(spark, data_dir, "fact_billing_line"), "billing_date", "line_amount")


def modal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appointments booked on the most frequent channel."""
    return pf.modal_rows(_raw(spark, data_dir, "fact_appointment"), "booking_channel_id",
                         ["appointment_id", "booking_channel_id", "updated_at"], ["appointment_id", "updated_at"])


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most common (specialty, status) pairs."""
    return pf.top_pairs(_raw(spark, data_dir, "fact_appointment"), "specialty_id", "appointment_status_id")


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the dashboard filters and the appointment date range."""
    return pf.filter_options(_raw(spark, data_dir, "fact_appointment"),
                             ["specialty_id", "provider_id", "booking_channel_id"], "appointment_date")


TYPED_FILTER_SPECS = [
    {"column": "cancellation_reason_id", "kind": "category", "values": ["1", "2"]},
    {"column": "booking_ts", "kind": "date_range", "start": "2024-01-01", "end": "2024-06-30"},
    {"column": "booking_channel_id", "kind": "range", "lo": 1, "hi": 2},
    {"column": "clinic", "kind": "category", "values": ["north"]},
]


def typed_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments with reason 1 or 2 booked in the first half of 2024 on channels 1-2."""
    raw = _raw(spark, data_dir, "fact_appointment")
    return pf.typed_filter(raw, TYPED_FILTER_SPECS).select(
        "appointment_id", "cancellation_reason_id", "booking_ts", "booking_channel_id", "updated_at")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 50 appointment rows for display."""
    raw = _raw(spark, data_dir, "fact_appointment")
    return pf.preview(raw, 50, ["appointment_id", "updated_at", "appointment_status_id"]).select(
        "appointment_id", "appointment_status_id", "updated_at")


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 50 appointment rows (seed 42)."""
    raw = _raw(spark, data_dir, "fact_appointment")
    return pf.preview(raw, 50, ["appointment_id", "updated_at", "appointment_status_id"], seed=42).select(
        "appointment_id", "appointment_status_id", "updated_at")


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent fingerprint of the appointment extract."""
    return pf.table_fingerprint(_raw(spark, data_dir, "fact_appointment"))

