"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from opsdecide.plans.kpis_sql import DAILY_KPIS_SQL, WITH

APPOINTMENT_STREAM_KPIS_SQL = DAILY_KPIS_SQL

BILLING_GAP_STREAM_SQL = WITH + """
SELECT appointment_id, appointment_date, provider_id, specialty_id FROM appts a
WHERE appointment_status_id = 1
  AND NOT EXISTS (SELECT 1 FROM fact_billing_line b WHERE b.appointment_id = a.appointment_id)
"""
