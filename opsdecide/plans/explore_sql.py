"""Reference SQL (DuckDB dialect) stating what the exploration jobs return.

Each constant runs over the raw tables registered as views under their own
names; the tests compare its result with the Spark job's.
"""

from opsdecide.plans.kpis_sql import WITH

_BILLING_COLUMNS = ["billing_line_id", "appointment_id", "billing_date", "line_amount", "billing_status_id",
                    "currency", "updated_at"]
_APPOINTMENT_COLUMNS = ["appointment_id", "patient_id", "provider_id", "specialty_id", "coverage_id",
                        "appointment_status_id", "booking_channel_id", "appointment_date", "appointment_start",
                        "booking_date", "booking_ts", "cancellation_ts", "cancellation_reason_id", "reminder_sent",
                        "extra_reminder", "updated_at"]
_NUMERIC_BILLING = ["line_amount", "billing_status_id"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _union([f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct,
       count(DISTINCT {c})::BIGINT AS "distinct",
       count(DISTINCT {c})::DOUBLE / nullif(count({c}), 0) AS distinct_ratio,
       {f"min({c})::DOUBLE" if c in _NUMERIC_BILLING else "NULL::DOUBLE"} AS min,
       {f"max({c})::DOUBLE" if c in _NUMERIC_BILLING else "NULL::DOUBLE"} AS max,
       {f"avg({c}::DOUBLE)" if c in _NUMERIC_BILLING else "NULL::DOUBLE"} AS mean,
       {f"quantile_cont({c}::DOUBLE, 0.5)" if c in _NUMERIC_BILLING else "NULL::DOUBLE"} AS median,
       {f"stddev_samp({c}::DOUBLE)" if c in _NUMERIC_BILLING else "NULL::DOUBLE"} AS std
FROM fact_billing_line""" for c in _BILLING_COLUMNS])

NULL_REPORT_SQL = "SELECT * FROM (" + _union([f"""
SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct
FROM fact_appointment""" for c in _APPOINTMENT_COLUMNS]) + ') ORDER BY nulls DESC, "column"'

TOP_VALUES_SQL = "WITH v AS (" + _union([f"""
SELECT '{c}' AS "column", CAST({c} AS VARCHAR) AS value FROM dim_patient WHERE {c} IS NOT NULL"""
                                          for c in ["patient_id", "age_band", "sex", "coverage_id"]]) + """),
counts AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL),
cols AS (SELECT "column", count(*) AS d, sum(n) AS nn FROM counts GROUP BY ALL HAVING count(*) BETWEEN 2 AND 50),
ranked AS (
  SELECT c."column", value, n, nn, row_number() OVER (PARTITION BY c."column" ORDER BY n DESC, value) AS rank
  FROM counts c JOIN cols USING ("column"))
SELECT "column", rank::INTEGER AS rank, value, n::BIGINT AS count, n / nn AS share FROM ranked WHERE rank <= 3
"""

IQR_OUTLIERS_SQL = "WITH v AS (" + _union([f"""
SELECT '{c}' AS "column", {c}::DOUBLE AS x FROM fact_billing_line WHERE {c} IS NOT NULL"""
                                            for c in _NUMERIC_BILLING]) + """),
q AS (SELECT "column", count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE n >= 4 AND q3 - q1 > 0),
c AS (SELECT f."column", q1, q3, lower, upper, n, count(*) FILTER (WHERE x < lower OR x > upper) AS outliers
      FROM f JOIN v USING ("column") GROUP BY ALL)
SELECT "column", q1, q3, lower, upper, outliers::BIGINT AS outliers, 100.0 * outliers / n AS outlier_pct
FROM c WHERE outliers > 0 ORDER BY outliers DESC, "column" LIMIT 3
"""

ZSCORE_OUTLIERS_SQL = "WITH v AS (" + _union([f"""
SELECT '{c}' AS "column", {c}::DOUBLE AS x FROM fact_billing_line WHERE {c} IS NOT NULL"""
                                               for c in _NUMERIC_BILLING]) + """),
s AS (SELECT "column", count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std FROM v GROUP BY ALL
      HAVING count(*) >= 30 AND stddev_samp(x) > 0)
SELECT s."column", mean, std, count(*) FILTER (WHERE abs((x - mean) / std) > 3)::BIGINT AS outliers,
       100.0 * count(*) FILTER (WHERE abs((x - mean) / std) > 3) / n AS outlier_pct
FROM s JOIN v USING ("column") GROUP BY s."column", mean, std, n
"""

FREQUENCY_TABLE_SQL = """
SELECT cancellation_reason_id AS value, count(*)::BIGINT AS count,
       count(*) / (SELECT count(*) FROM fact_appointment) AS share
FROM fact_appointment GROUP BY cancellation_reason_id
ORDER BY count DESC, value NULLS LAST LIMIT 15
"""

_APPT_COLS = ", ".join(_APPOINTMENT_COLUMNS)
PROFILE_TABLE_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS rows,
         (""" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _APPOINTMENT_COLUMNS) + """) AS null_cells,
         (""" + " + ".join(f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) >= 0.4 * count(*) THEN 1 ELSE 0 END"
                          for c in _APPOINTMENT_COLUMNS) + """) AS heavy,
         count(DISTINCT appointment_id) AS first_col_distinct
  FROM fact_appointment),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT """ + _APPT_COLS + """ FROM fact_appointment)),
m AS (
  SELECT rows, null_cells, 100.0 * null_cells / (rows * 16) AS null_pct, rows - distinct_rows AS duplicate_rows,
         100.0 * (rows - distinct_rows) / rows AS duplicate_pct, first_col_distinct, heavy
  FROM t, d),
p AS (
  SELECT *, greatest(
    (CASE WHEN null_pct > 25 THEN 2 WHEN null_pct > 10 THEN 1 ELSE 0 END)
    + (CASE WHEN duplicate_pct > 10 THEN 2 WHEN duplicate_pct > 5 THEN 1 ELSE 0 END)
    + (CASE WHEN heavy >= 8 THEN 1 ELSE 0 END) - 1, 0) AS penalty
  FROM m)
SELECT rows::BIGINT AS rows, 16 AS columns, null_cells::BIGINT AS null_cells, null_pct,
       duplicate_rows::BIGINT AS duplicate_rows, duplicate_pct, first_col_distinct::BIGINT AS first_col_distinct,
       penalty::INTEGER AS penalty,
       CASE WHEN penalty <= 1 THEN 'high' WHEN penalty <= 3 THEN 'medium' ELSE 'low' END AS grade
FROM p
"""

LARGEST_DEVIATIONS_SQL = """
WITH m AS (SELECT avg(line_amount::DOUBLE) AS mean FROM fact_billing_line)
SELECT billing_line_id, line_amount, line_amount::DOUBLE - mean AS deviation
FROM fact_billing_line, m
ORDER BY abs(line_amount::DOUBLE - mean) DESC, billing_line_id, updated_at LIMIT 20
"""

SEGMENT_MEANS_SQL = """
SELECT billing_status_id, avg(line_amount::DOUBLE) AS mean_amount, count(*)::BIGINT AS rows
FROM fact_billing_line GROUP BY billing_status_id ORDER BY mean_amount DESC, billing_status_id LIMIT 20
"""

_FLAGGED = WITH + """,
e AS (SELECT *, CASE WHEN appointment_status_id = 3 THEN 1 ELSE 0 END AS flag
      FROM appts WHERE appointment_status_id IN (1, 3))
"""

WORST_SEGMENT_SQL = _FLAGGED + """,
g AS (SELECT specialty_id, avg(flag) AS rate, count(*) AS rows FROM e GROUP BY ALL HAVING count(*) >= 5),
o AS (SELECT avg(flag) AS overall FROM e),
w AS (SELECT * FROM g ORDER BY rate DESC, specialty_id LIMIT 1)
SELECT specialty_id, rate, rows::BIGINT AS rows, overall,
       CASE WHEN overall = 0 THEN 0 ELSE 100.0 * (rate - overall) / overall END AS gap_pct
FROM w, o WHERE (SELECT count(*) FROM g) >= 2
"""

DRILL_DOWN_SQL = _FLAGGED + """,
f AS (SELECT * FROM e WHERE booking_channel_id IS NOT NULL),
o AS (SELECT booking_channel_id, avg(flag) AS outer_rate, count(*) AS outer_rows FROM f GROUP BY ALL
      ORDER BY outer_rate DESC, booking_channel_id LIMIT 1),
i AS (SELECT specialty_id, avg(flag) AS inner_rate, count(*) AS inner_rows
      FROM f WHERE booking_channel_id = (SELECT booking_channel_id FROM o) GROUP BY ALL
      ORDER BY inner_rate DESC, specialty_id LIMIT 1)
SELECT o.booking_channel_id, outer_rate, outer_rows::BIGINT AS outer_rows, specialty_id, inner_rate,
       inner_rows::BIGINT AS inner_rows
FROM o, i
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT line_amount::DOUBLE AS x FROM fact_billing_line WHERE line_amount IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi,
             least(greatest(count(*) // 5, 10), 40) AS bins FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor(bins * (x - lo) / (hi - lo))::BIGINT + 1, bins) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / bins AS lower, lo + g.bin * (hi - lo) / bins AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM s, range(1, s.bins + 1) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

TIME_ROLLUP_SQL = """
WITH q AS (SELECT date_trunc('quarter', billing_date)::DATE AS quarter_start, sum(line_amount) AS amount,
                  count(*) AS rows
           FROM fact_billing_line WHERE billing_date IS NOT NULL GROUP BY ALL),
b AS (SELECT quarter_start FROM q ORDER BY amount DESC, quarter_start LIMIT 1)
SELECT q.quarter_start, amount, rows::BIGINT AS rows, q.quarter_start = b.quarter_start AS busiest FROM q, b
"""

MODAL_ROWS_SQL = """
WITH m AS (SELECT booking_channel_id FROM fact_appointment WHERE booking_channel_id IS NOT NULL
           GROUP BY ALL ORDER BY count(*) DESC, booking_channel_id LIMIT 1)
SELECT appointment_id, booking_channel_id, updated_at FROM fact_appointment
WHERE booking_channel_id = (SELECT booking_channel_id FROM m)
ORDER BY appointment_id, updated_at LIMIT 20
"""

TOP_PAIRS_SQL = """
SELECT specialty_id, appointment_status_id, count(*)::BIGINT AS count FROM fact_appointment
GROUP BY ALL ORDER BY count DESC, specialty_id, appointment_status_id LIMIT 20
"""

FILTER_OPTIONS_SQL = "WITH v AS (" + _union([f"""
SELECT DISTINCT '{c}' AS filter, {c} AS x FROM fact_appointment WHERE {c} IS NOT NULL"""
                                              for c in ["specialty_id", "provider_id", "booking_channel_id"]]) + """),
r AS (SELECT filter, x, row_number() OVER (PARTITION BY filter ORDER BY x) AS rn FROM v)
SELECT filter, CAST(x AS VARCHAR) AS value FROM r WHERE rn <= 200
UNION ALL SELECT 'date_min', strftime(min(appointment_date), '%Y-%m-%d') FROM fact_appointment
UNION ALL SELECT 'date_max', strftime(max(appointment_date), '%Y-%m-%d') FROM fact_appointment
"""

TYPED_FILTER_SQL = """
SELECT appointment_id, cancellation_reason_id, booking_ts, booking_channel_id, updated_at FROM fact_appointment
WHERE cancellation_reason_id IN ('1', '2')
  AND (booking_ts IS NULL OR (booking_ts >= TIMESTAMP '2024-01-01' AND booking_ts < TIMESTAMP '2024-07-01'))
  AND (booking_channel_id IS NULL OR booking_channel_id BETWEEN 1 AND 2)
"""

PREVIEW_SQL = """
SELECT appointment_id, appointment_status_id, updated_at FROM fact_appointment
ORDER BY appointment_id, updated_at, appointment_status_id LIMIT 50
"""

_CATEGORIES = ["specialty_id", "coverage_id", "booking_channel_id", "appointment_status_id", "age_band", "sex"]
_MEASURES = ["lead_days", "hour", "revenue"]

COMPARE_GROUPS_SQL = WITH + """,
rev AS (SELECT appointment_id, sum(line_amount) FILTER (WHERE billing_status_id <> 3)::DOUBLE AS revenue FROM lines GROUP BY ALL),
r AS (SELECT a.*, p.age_band, p.sex, greatest(date_diff('day', booking_date, appointment_date), 0) AS lead_days,
             hour(appointment_start) AS hour, coalesce(rev.revenue, 0) AS revenue
      FROM appts a LEFT JOIN dim_patient p USING (patient_id) LEFT JOIN rev USING (appointment_id)),
g AS (""" + _union([f"""
SELECT '{c}' AS category, '{m}' AS measure, {c}::VARCHAR AS grp, count(*) AS n, avg({m}) AS mean FROM r
WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) >= 10""" for c in _CATEGORIES for m in _MEASURES]) + """),
k AS (SELECT *, row_number() OVER (PARTITION BY category, measure ORDER BY n DESC, grp) AS pos FROM g)
SELECT a.category, a.measure, a.grp AS group_a, a.n AS rows_a, a.mean AS mean_a, b.grp AS group_b, b.n AS rows_b,
       b.mean AS mean_b, a.mean - b.mean AS difference
FROM k a JOIN k b ON a.category = b.category AND a.measure = b.measure AND a.pos = 1 AND b.pos = 2
"""
