"""Streaming jobs: final state equals the batch definition, across restarts and late corrections."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opsdecide.operators import kpi, mart
from opsdecide.plans import streams, streams_sql
from opsdecide.streaming import incremental
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("name", ["appointment_stream_kpis", "billing_gap_stream"])
def test_final_state_matches_reference_sql(spark, odd, name):
    sql = getattr(streams_sql, name.upper() + "_SQL")
    assert_same(spark_rows(getattr(streams, name)(spark, odd)), duck_rows(duck_views(odd), sql))


def test_restart_with_late_corrections_counts_each_appointment_once(spark, odd):
    raw = spark.read.parquet(f"{odd}/fact_appointment.parquet")
    lines = spark.read.parquet(f"{odd}/fact_billing_line.parquet")
    feed = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    line_feed = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    cut = F.col("updated_at") < F.lit("2024-01-01").cast("timestamp_ntz")
    raw.filter(cut).coalesce(1).write.mode("append").parquet(feed)
    lines.filter(F.col("billing_date") < "2024-01-01").coalesce(1).write.mode("append").parquet(line_feed)
    incremental.run_daily_kpis_stream(spark, feed, out)
    incremental.run_billing_gap_stream(spark, feed, line_feed, out + "-gap")
    raw.filter(~cut).coalesce(1).write.mode("append").parquet(feed)
    lines.filter(F.col("billing_date") >= "2024-01-01").coalesce(1).write.mode("append").parquet(line_feed)
    # A second start resumes from the checkpoint and sees only the new files.
    kpis = incremental.run_daily_kpis_stream(spark, feed, out, files_per_batch=1)
    gap = incremental.run_billing_gap_stream(spark, feed, line_feed, out + "-gap", files_per_batch=1)
    expected = kpi.daily_kpis(mart.current_appointments(raw))
    assert_same(spark_rows(kpis.rows("daily_kpis").drop("appointment_month")), spark_rows(expected))
    billed = lines.select("appointment_id").distinct()
    gap_expected = (mart.current_appointments(raw).filter("appointment_status_id = 1")
                    .join(billed, "appointment_id", "left_anti")
                    .select("appointment_id", "appointment_date", "provider_id", "specialty_id"))
    assert_same(spark_rows(gap.rows("billing_gap").drop("appointment_month")), spark_rows(gap_expected))
    assert os.path.isdir(os.path.join(out, "_checkpoint", "daily_kpis"))


def test_a_batch_is_read_from_its_files_and_not_held_in_memory(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "feed"))
    feed = spark.readStream.schema("id long").parquet(str(tmp_path / "feed"))
    seen = []
    incremental._run(feed, lambda batch: seen.append((batch.count(), batch.count(), batch.storageLevel.useMemory)),
                     str(tmp_path / "out"), "ids")
    assert seen == [(3, 3, False)]
