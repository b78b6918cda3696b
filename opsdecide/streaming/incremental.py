"""Structured Streaming jobs that keep mart views current as extracts arrive.

The feeds are the raw extract folders read as file streams.  Corrections
arrive as later versions of a key, possibly weeks later, so each micro-batch
is merged into a table of current versions (``sources.publish.merge_latest``),
and the derived view is computed anew only for the months the batch touched.

All tables of a job change at once (``sources.versions``), and merging a batch
twice changes nothing.  So a micro-batch stopped anywhere is simply run again;
the stream's checkpoint records which input files are done.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED
from opsdecide.operators import kpi, mart
from opsdecide.sources.publish import merge_latest
from opsdecide.sources.versions import TableSet

APPOINTMENTS, BILLED = "current_appointments", "billed_appointments"
FILES_PER_BATCH = 1000


def _file_stream(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """A Parquet feed as a stream: a folder of files, or a single file watched in its folder."""
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", files_per_batch)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(feed: DataFrame, apply: Callable[[DataFrame], None], out_dir: str, name: str) -> None:
    """Apply ``apply`` to every micro-batch of the files now in ``feed`` that earlier runs have not done.

    Each use of a batch reads its files again: held in memory, rows take several times the space of their files.
    """
    (feed.writeStream.foreachBatch(lambda batch, _: apply(batch))
     .option("checkpointLocation", os.path.join(out_dir, "_checkpoint", name))
     .trigger(availableNow=True).start().awaitTermination())


def run_daily_kpis_stream(spark: SparkSession, source: str, out_dir: str,
                          files_per_batch: int = FILES_PER_BATCH) -> TableSet:
    """Process every new file in ``source`` and keep the table ``daily_kpis`` in ``out_dir`` current."""
    tables = TableSet(spark, out_dir)

    def apply(batch: DataFrame) -> None:
        new, months = merge_latest(tables, APPOINTMENTS, mart.clean_appointments(batch), "appointment_id",
                                   "appointment_month", mart.newest_appointments)
        daily = kpi.daily_kpis(tables.rows(APPOINTMENTS, new)).withColumn(
            "appointment_month", F.trunc("appointment_date", "month"))
        kpis = tables.write("daily_kpis", daily, "appointment_month")
        tables.commit(**{APPOINTMENTS: tables.replace(APPOINTMENTS, new, months),
                         "daily_kpis": tables.replace("daily_kpis", kpis, months)})

    _run(_file_stream(spark, source, files_per_batch), apply, out_dir, "daily_kpis")
    return tables


def run_billing_gap_stream(spark: SparkSession, appointments: str, lines: str, out_dir: str,
                           files_per_batch: int = FILES_PER_BATCH) -> TableSet:
    """Keep the table ``billing_gap`` in ``out_dir`` current: attended appointments without any billing line.

    Appointments and billing lines arrive as two streams, merged into one
    feed.  The ids of billed appointments are kept by month of billing; an
    appointment leaves the gap as soon as a line arrives, and a line that
    comes before its appointment is remembered.
    """
    tables = TableSet(spark, out_dir)
    raw = _file_stream(spark, appointments, files_per_batch).select(F.struct(*mart.APPOINTMENT_COLUMNS).alias("visit"))
    month = F.trunc("billing_date", "month").alias("billing_month")
    billed = _file_stream(spark, lines, files_per_batch).select(F.struct("appointment_id", month).alias("billed"))

    def apply(batch: DataFrame) -> None:
        visits = mart.clean_appointments(batch.where("visit is not null").select("visit.*"))
        ids = batch.where("billed.appointment_id is not null").select("billed.*")
        new, months = merge_latest(tables, APPOINTMENTS, visits, "appointment_id", "appointment_month",
                                   mart.newest_appointments)
        current = tables.replace(APPOINTMENTS, new, months)
        new_ids, billing_months = merge_latest(
            tables, BILLED, ids, "appointment_id", "billing_month",
            lambda rows: mart.latest_version(rows, ["appointment_id"], [F.desc("billing_month")]))
        every_id = tables.replace(BILLED, new_ids, billing_months)

        cleared = tables.rows(APPOINTMENTS, current).join(ids.select("appointment_id").distinct(), "appointment_id", "left_semi")
        months |= tables.places(APPOINTMENTS, current, "appointment_month", cleared)
        gap = (tables.rows(APPOINTMENTS, current.at(months)).where(F.col("appointment_status_id") == ATTENDED)
               .join(tables.rows(BILLED, every_id), "appointment_id", "left_anti")
               .select("appointment_id", "appointment_date", "provider_id", "specialty_id", "appointment_month"))
        flags = tables.write("billing_gap", gap, "appointment_month")
        tables.commit(**{APPOINTMENTS: current, BILLED: every_id, "billing_gap": tables.replace("billing_gap", flags, months)})

    _run(raw.unionByName(billed, allowMissingColumns=True), apply, out_dir, "billing_gap")
    return tables
