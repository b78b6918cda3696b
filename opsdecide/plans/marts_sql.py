"""Reference SQL (DuckDB dialect) for the published mart and its quality suite."""

from opsdecide.plans.kpis_sql import WITH

MART_BUILD_SQL = WITH + """
SELECT appointment_id, patient_id, provider_id, specialty_id, coverage_id, appointment_status_id,
       booking_channel_id, appointment_date, appointment_start, booking_date, booking_ts, cancellation_ts,
       cancellation_reason_id, reminder_sent, extra_reminder, updated_at, appointment_month
FROM appts
"""

MART_UPSERT_SQL = WITH + """
SELECT appointment_id, appointment_status_id, appointment_date, updated_at FROM appts
"""

_REASON = ("CASE WHEN regexp_full_match(trim(c.cancellation_reason_id), '[0-9]+') "
           "THEN CAST(trim(c.cancellation_reason_id) AS INTEGER) END")
_TS = "coalesce(trim(cancellation_ts), '')"


def _fk(check: str, child: str, key: str, parent: str, pkey: str, expr: str | None = None) -> str:
    k = expr or f"c.{key}"
    return (f"SELECT '{check}' AS check_id, count(*) AS violations FROM {child} c "
            f"WHERE {k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = {k})")


QUALITY_REPORT_SQL = "WITH checks AS (\n" + "\nUNION ALL\n".join([
    "SELECT 'unique_appointment', count(*) FROM (SELECT appointment_id FROM fact_appointment "
    "WHERE appointment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    "SELECT 'unique_billing_line', count(*) FROM (SELECT billing_line_id FROM fact_billing_line "
    "WHERE billing_line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
    "SELECT 'required_appointment', count(*) FROM fact_appointment WHERE appointment_id IS NULL OR patient_id IS NULL "
    "OR provider_id IS NULL OR specialty_id IS NULL OR coverage_id IS NULL OR appointment_status_id IS NULL "
    "OR booking_channel_id IS NULL OR appointment_date IS NULL OR appointment_start IS NULL OR booking_date IS NULL "
    "OR booking_ts IS NULL",
    "SELECT 'required_billing', count(*) FROM fact_billing_line WHERE billing_line_id IS NULL OR billing_date IS NULL "
    "OR line_amount IS NULL OR billing_status_id IS NULL OR currency IS NULL",
    _fk("fk_patient", "fact_appointment", "patient_id", "dim_patient", "patient_id"),
    _fk("fk_provider", "fact_appointment", "provider_id", "dim_provider", "provider_id"),
    _fk("fk_specialty", "fact_appointment", "specialty_id", "dim_specialty", "specialty_id"),
    _fk("fk_coverage", "fact_appointment", "coverage_id", "dim_coverage", "coverage_id"),
    _fk("fk_status", "fact_appointment", "appointment_status_id", "dim_appointment_status", "appointment_status_id"),
    _fk("fk_channel", "fact_appointment", "booking_channel_id", "dim_booking_channel", "booking_channel_id"),
    _fk("fk_reason", "fact_appointment", "cancellation_reason_id", "dim_cancellation_reason",
        "cancellation_reason_id", _REASON),
    _fk("fk_billing_appointment", "fact_billing_line", "appointment_id", "fact_appointment", "appointment_id",
        "c.appointment_id"),
    _fk("fk_billing_status", "fact_billing_line", "billing_status_id", "dim_billing_status", "billing_status_id"),
    "SELECT 'booking_after_appointment', count(*) FROM fact_appointment WHERE booking_date > appointment_date",
    "SELECT 'negative_amount', count(*) FROM fact_billing_line WHERE line_amount < 0",
    "SELECT 'currency_not_ars', count(*) FROM fact_billing_line WHERE trim(currency) <> 'ARS'",
    f"SELECT 'cancelled_without_ts', count(*) FROM fact_appointment WHERE appointment_status_id = 2 AND {_TS} = ''",
    f"SELECT 'ts_without_cancel', count(*) FROM fact_appointment WHERE appointment_status_id IN (1, 3) AND {_TS} <> ''",
    f"SELECT 'reason_without_cancel', count(*) FROM fact_appointment c WHERE appointment_status_id <> 2 "
    f"AND {_REASON} IS NOT NULL",
    "SELECT 'unbilled_attended', count(*) FROM fact_appointment a WHERE appointment_status_id = 1 AND NOT EXISTS "
    "(SELECT 1 FROM fact_billing_line b WHERE b.appointment_id = a.appointment_id)",
]) + """),
rows AS (SELECT check_id, CASE WHEN violations = 0 THEN 'ok' WHEN check_id = 'unbilled_attended' THEN 'warn'
                               ELSE 'fail' END AS severity, violations::BIGINT AS violations
         FROM checks c(check_id, violations))
SELECT *, (SELECT bool_and(severity <> 'fail') FROM rows) AS suite_passed FROM rows
"""
