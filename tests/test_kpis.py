"""Mart and KPI jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from opsdecide.plans import kpis, kpis_sql
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_views

CASES = [
    ("appointment_base", kpis.appointment_base, kpis_sql.APPOINTMENT_BASE_SQL),
    ("calendar_dim", kpis.calendar_dim, kpis_sql.CALENDAR_DIM_SQL),
    ("flatten_visits", kpis.flatten_visits, kpis_sql.FLATTEN_VISITS_SQL),
    ("slice_appointments", kpis.slice_appointments, kpis_sql.SLICE_APPOINTMENTS_SQL),
    ("eligible_population", kpis.eligible_population, kpis_sql.ELIGIBLE_POPULATION_SQL),
    ("segment_bins", kpis.segment_bins, kpis_sql.SEGMENT_BINS_SQL),
    ("daily_kpis", kpis.daily_kpis, kpis_sql.DAILY_KPIS_SQL),
    ("monthly_kpis_by_specialty", kpis.monthly_kpis_by_specialty, kpis_sql.MONTHLY_KPIS_BY_SPECIALTY_SQL),
    ("monthly_kpis_by_provider", kpis.monthly_kpis_by_provider, kpis_sql.MONTHLY_KPIS_BY_PROVIDER_SQL),
    ("revenue_bridge", kpis.revenue_bridge, kpis_sql.REVENUE_BRIDGE_SQL),
    ("executive_kpis", kpis.executive_kpis, kpis_sql.EXECUTIVE_KPIS_SQL),
    ("no_show_by_segment", kpis.no_show_by_segment, kpis_sql.NO_SHOW_BY_SEGMENT_SQL),
    ("cancellations_by_channel", kpis.cancellations_by_channel, kpis_sql.CANCELLATIONS_BY_CHANNEL_SQL),
    ("attended_by_period", kpis.attended_by_period, kpis_sql.ATTENDED_BY_PERIOD_SQL),
    ("billed_by_month", kpis.billed_by_month, kpis_sql.BILLED_BY_MONTH_SQL),
    ("reconciliation_summary", kpis.reconciliation_summary, kpis_sql.RECONCILIATION_SUMMARY_SQL),
    ("unbilled_detail", kpis.unbilled_detail, kpis_sql.UNBILLED_DETAIL_SQL),
    ("attended_vs_billed", kpis.attended_vs_billed, kpis_sql.ATTENDED_VS_BILLED_SQL),
    ("avg_revenue_per_appointment", kpis.avg_revenue_per_appointment, kpis_sql.AVG_REVENUE_PER_APPOINTMENT_SQL),
    ("revenue_per_attended", kpis.revenue_per_attended, kpis_sql.REVENUE_PER_ATTENDED_SQL),
    ("late_cancellation_rate", kpis.late_cancellation_rate, kpis_sql.LATE_CANCELLATION_RATE_SQL),
    ("occupancy_proxy", kpis.occupancy_proxy, kpis_sql.OCCUPANCY_PROXY_SQL),
    ("volume_mix", kpis.volume_mix, kpis_sql.VOLUME_MIX_SQL),
    ("rate_matrix", kpis.rate_matrix, kpis_sql.RATE_MATRIX_SQL),
    ("flat_table_kpis", kpis.flat_table_kpis, kpis_sql.FLAT_TABLE_KPIS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, data_dir))
    expected = duck_rows(duck_views(data_dir), sql)
    assert_same(actual, expected)
