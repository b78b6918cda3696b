"""Shared inputs of the runnable jobs: raw tables and their current versions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED, NO_SHOW
from opsdecide.operators import mart
from opsdecide.sources.raw import Tables


class MartInputs:
    """Raw tables of a data folder and the mart views derived from them.

    Every attribute is a lazy DataFrame; nothing runs until a job acts on it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = Tables(spark, data_dir)

    @cached_property
    def appointments(self) -> DataFrame:
        """Current appointments (latest version per appointment_id), cleaned."""
        return mart.current_appointments(self.raw.fact_appointment)

    def current(self, *columns: str) -> DataFrame:
        """Current appointments with only these columns, the key, status, date and version time."""
        return mart.current_appointments(self.raw.fact_appointment, columns)

    @cached_property
    def lines(self) -> DataFrame:
        """Current billing lines (latest version per billing_line_id)."""
        return mart.current_billing_lines(self.raw.fact_billing_line)

    @cached_property
    def eligible(self) -> DataFrame:
        return mart.eligible_population(self.appointments, self.raw.dim_patient)

    def eligible_with(self, *columns: str) -> DataFrame:
        """The modelling population with only these appointment columns beside those that ``current`` keeps."""
        return mart.eligible_population(self.current("patient_id", *columns), self.raw.dim_patient)

    def eligible_appointments(self) -> DataFrame:
        """Current attended or no-show appointments (no patient join) with label y."""
        return (self.appointments.filter(F.col("appointment_status_id").isin(ATTENDED, NO_SHOW))
                .withColumn("y", (F.col("appointment_status_id") == NO_SHOW).cast("int")))

    @cached_property
    def base(self) -> DataFrame:
        r = self.raw
        return mart.appointment_base(self.appointments, r.dim_appointment_status, r.dim_specialty,
                                     r.dim_coverage, r.dim_booking_channel, r.dim_provider,
                                     r.dim_cancellation_reason)
