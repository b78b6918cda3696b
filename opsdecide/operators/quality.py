"""Data-quality suite of the appointment mart.

Each check returns ``(check_id, severity, violations)``.  Row rules over one
table, including references to the fixed code tables, are fused into a
single aggregate, so the suite reads each fact once for them; uniqueness is
one grouped count per key, and references to tables that grow with the data
(patients, providers, appointments) are anti joins against the parent's
distinct keys.  The
report is a union of one-row results with the suite's verdict attached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdecide.functions.columns import ATTENDED, CANCELLED, NO_SHOW, parse_int_code

WARN_ONLY = ("unbilled_attended",)


def _one(check_id: str, violations: Column) -> list[Column]:
    return [F.lit(check_id).alias("check_id"), violations.cast("bigint").alias("violations")]


def check_unique(df: DataFrame, key: str, check_id: str) -> DataFrame:
    """Number of key values that occur more than once (groups, not rows)."""
    dup = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return dup.agg(*_one(check_id, F.count_if(F.col("_n") > 1)))


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule, all rules in one scan; a NULL rule result is no violation."""
    one = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, cond in enumerate(rules.values())])
    entries = [F.struct(F.lit(name).alias("check_id"), F.col(f"r{i}").cast("bigint").alias("violations"))
               for i, name in enumerate(rules)]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def check_reference(child: DataFrame, key: str, parent: DataFrame, parent_key: str, check_id: str,
                    child_key: Column | None = None) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent."""
    k = (child_key if child_key is not None else F.col(key)).alias("_k")
    keys = child.select(k).filter(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_key).alias("_k")).distinct()
    return keys.join(parents, "_k", "left_anti").agg(*_one(check_id, F.count(F.lit(1))))


def check_unbilled(appts: DataFrame, lines: DataFrame, check_id: str = "unbilled_attended") -> DataFrame:
    """Attended appointment rows with no billing line for their appointment_id."""
    billed = lines.select("appointment_id").filter(F.col("appointment_id").isNotNull()).distinct()
    return (appts.filter(F.col("appointment_status_id") == ATTENDED)
            .join(billed, "appointment_id", "left_anti").agg(*_one(check_id, F.count(F.lit(1)))))


REQUIRED_APPOINTMENT = ["appointment_id", "patient_id", "provider_id", "specialty_id", "coverage_id",
                        "appointment_status_id", "booking_channel_id", "appointment_date", "appointment_start",
                        "booking_date", "booking_ts"]
REQUIRED_BILLING = ["billing_line_id", "billing_date", "line_amount", "billing_status_id", "currency"]


def _any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def quality_checks(t) -> list[DataFrame]:
    """All checks of the mart over raw tables ``t`` (attributes named after the tables)."""
    a, b = t.fact_appointment, t.fact_billing_line
    ts_text = F.coalesce(F.trim(F.col("cancellation_ts")), F.lit(""))
    reason = parse_int_code("cancellation_reason_id")
    cancelled = F.col("appointment_status_id") == CANCELLED
    appt_rules = {
        "required_appointment": _any_null(REQUIRED_APPOINTMENT),
        "booking_after_appointment": F.col("booking_date") > F.col("appointment_date"),
        "cancelled_without_ts": cancelled & (ts_text == ""),
        "ts_without_cancel": F.col("appointment_status_id").isin(ATTENDED, NO_SHOW) & (ts_text != ""),
        "reason_without_cancel": ~cancelled & reason.isNotNull(),
    }
    bill_rules = {
        "required_billing": _any_null(REQUIRED_BILLING),
        "negative_amount": F.col("line_amount") < 0,
        "currency_not_ars": F.trim(F.col("currency")) != "ARS",
    }
    # Code tables are fixed and tiny: joined to the fact, they are checked in the scan of the row rules.
    def reference(rows, rules, key, codes, check_id, parsed=None):
        known, value = f"_{check_id}", F.col(key) if parsed is None else parsed
        rules[check_id] = value.isNotNull() & F.col(known).isNull()
        return rows.join(F.broadcast(codes.select(F.col(key).alias(known)).distinct()), value == F.col(known), "left")

    coded = reference(a, appt_rules, "specialty_id", t.dim_specialty, "fk_specialty")
    coded = reference(coded, appt_rules, "coverage_id", t.dim_coverage, "fk_coverage")
    coded = reference(coded, appt_rules, "appointment_status_id", t.dim_appointment_status, "fk_status")
    coded = reference(coded, appt_rules, "booking_channel_id", t.dim_booking_channel, "fk_channel")
    coded = reference(coded, appt_rules, "cancellation_reason_id", t.dim_cancellation_reason, "fk_reason", reason)
    coded_lines = reference(b, bill_rules, "billing_status_id", t.dim_billing_status, "fk_billing_status")
    return [
        check_unique(a, "appointment_id", "unique_appointment"),
        check_unique(b, "billing_line_id", "unique_billing_line"),
        check_rows(coded, appt_rules),
        check_rows(coded_lines, bill_rules),
        check_reference(a, "patient_id", t.dim_patient, "patient_id", "fk_patient"),
        check_reference(a, "provider_id", t.dim_provider, "provider_id", "fk_provider"),
        check_reference(b, "appointment_id", a, "appointment_id", "fk_billing_appointment"),
        check_unbilled(a, b),
    ]


def quality_report(checks: Sequence[DataFrame]) -> DataFrame:
    """Union of the checks with severity and the suite verdict (false iff a check fails)."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    sev = (F.when(F.col("violations") == 0, "ok")
           .when(F.col("check_id").isin(*WARN_ONLY), "warn").otherwise("fail"))
    rows = out.select("check_id", sev.alias("severity"), "violations")
    verdict = rows.agg(F.bool_and(F.col("severity") != "fail").alias("suite_passed"))
    return rows.crossJoin(verdict)
