"""Runnable streaming jobs: daily KPIs and the billing gap kept current from the raw feeds.

Each job processes every file present in the feed folders and returns the
maintained table.  State, output and the stream checkpoint live in a fresh
folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsdecide.session import shared_dir
from opsdecide.sources.raw import table_path
from opsdecide.streaming import incremental


def appointment_stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily appointment KPIs maintained from the appointment feed, corrections applied."""
    tables = incremental.run_daily_kpis_stream(spark, table_path(data_dir, "fact_appointment"),
                                               shared_dir(spark, "stream-kpis"))
    return tables.rows("daily_kpis").drop("appointment_month")


def billing_gap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended appointments still without a billing line, maintained from both feeds."""
    tables = incremental.run_billing_gap_stream(spark, table_path(data_dir, "fact_appointment"),
                                                table_path(data_dir, "fact_billing_line"), shared_dir(spark, "stream-gap"))
    return tables.rows("billing_gap").drop("appointment_month")
