"""Reading the raw extracts of the booking and billing systems.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading is
lazy: Catalyst pushes the column selection and filters of whatever query
consumes the table down to the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CODE_TABLES = (
    "dim_specialty",
    "dim_coverage",
    "dim_appointment_status",
    "dim_booking_channel",
    "dim_billing_status",
    "dim_cancellation_reason",
)
DIMENSIONS = CODE_TABLES + ("dim_patient", "dim_provider")
FACTS = ("fact_appointment", "fact_billing_line")
MART_TABLES = FACTS + DIMENSIONS


class MissingTableError(FileNotFoundError):
    """A required input table is absent."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; a missing table raises ``MissingTableError``."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingTableError(f"input table {name!r} not found at {path}") from exc
        raise


class Tables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
