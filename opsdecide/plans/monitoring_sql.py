"""Reference SQL (DuckDB dialect) for the modelling features, the split and the date windows."""

from opsdecide.plans.kpis_sql import WITH

CALENDAR_FEATURES_SQL = WITH + """
SELECT appointment_id, hour(appointment_start)::INTEGER AS hour, coalesce(hour(booking_ts), 0)::INTEGER AS booking_hour,
       (isodow(appointment_date) - 1)::INTEGER AS weekday, month(appointment_date)::INTEGER AS month,
       greatest(date_diff('day', booking_date, appointment_date), 0)::INTEGER AS lead_days
FROM appts
"""

HISTORY_FEATURES_SQL = WITH + """,
e AS (SELECT *, CASE WHEN appointment_status_id = 3 THEN 1 ELSE 0 END AS ns
      FROM appts WHERE appointment_status_id IN (1, 3)),
h AS (
  SELECT appointment_id,
         CASE WHEN patient_id IS NULL THEN 0 ELSE coalesce(count(*) OVER wp, 0) END AS pc,
         CASE WHEN patient_id IS NULL THEN 0 ELSE coalesce(sum(ns) OVER wp, 0) END AS pn,
         CASE WHEN provider_id IS NULL THEN 0 ELSE coalesce(count(*) OVER wv, 0) END AS vc,
         CASE WHEN provider_id IS NULL THEN 0 ELSE coalesce(sum(ns) OVER wv, 0) END AS vn
  FROM e
  WINDOW wp AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_start, appointment_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wv AS (PARTITION BY provider_id ORDER BY appointment_date, appointment_start, appointment_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT appointment_id, pc::INTEGER AS patient_prior_count, pn::INTEGER AS patient_prior_no_show,
       CASE WHEN pc > 0 THEN pn / pc ELSE 0.0 END AS patient_prior_rate,
       vc::INTEGER AS provider_prior_count, vn::INTEGER AS provider_prior_no_show,
       CASE WHEN vc > 0 THEN vn / vc ELSE 0.0 END AS provider_prior_rate,
       CASE WHEN pc > 0 THEN 1 ELSE 0 END::INTEGER AS is_repeat
FROM h
"""

_ELIGIBLE = WITH + """,
el AS (SELECT a.*, p.age_band, p.sex, CASE WHEN appointment_status_id = 3 THEN 1 ELSE 0 END AS label
       FROM appts a JOIN dim_patient p USING (patient_id) WHERE appointment_status_id IN (1, 3))
"""

TEMPORAL_SPLIT_SQL = _ELIGIBLE + """,
d AS (SELECT appointment_date AS d, row_number() OVER (ORDER BY appointment_date) - 1 AS i,
             count(*) OVER () AS n FROM (SELECT DISTINCT appointment_date FROM el)),
c AS (SELECT d AS cutoff FROM d WHERE i = least(greatest(1, floor(n * 0.8)::BIGINT - 1), n - 2))
SELECT appointment_id, appointment_date, CASE WHEN appointment_date <= cutoff THEN 'train' ELSE 'test' END AS split,
       cutoff
FROM el, c
"""

_WINDOWS = _ELIGIBLE + """,
t AS (SELECT *, epoch(appointment_date::TIMESTAMP)::DOUBLE AS ts FROM el),
q AS (SELECT list_sort(list_distinct(quantile_cont(ts, [0, 1 / 3, 2 / 3, 1]))) AS edges FROM t),
w AS (SELECT t.*, CASE WHEN len(edges) < 3 THEN 0
                       ELSE len(list_filter(edges[2:len(edges) - 1], lambda e: e < ts)) END::INTEGER AS "window"
      FROM t, q)
"""

TIME_WINDOWS_SQL = _WINDOWS + """
SELECT "window", count(*)::BIGINT AS rows, min(appointment_date) AS first_date, max(appointment_date) AS last_date,
       avg(label) AS prevalence
FROM w GROUP BY "window"
"""

PREVALENCE_DRIFT_SQL = _WINDOWS + """,
p AS (SELECT "window", avg(label) AS cur FROM w GROUP BY "window"),
r AS (SELECT cur AS ref FROM p WHERE "window" = 0)
SELECT "window", ref AS ref_prevalence, cur AS cur_prevalence, abs(cur - ref) AS abs_diff,
       CASE WHEN ref > 1e-9 THEN (cur - ref) / ref END AS rel_diff, abs(cur - ref) > 0.03 AS alert
FROM p, r WHERE "window" <> 0
"""
