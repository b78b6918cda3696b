"""Reference SQL (DuckDB dialect) for the modelling jobs whose result SQL can state."""

from opsdecide.plans.kpis_sql import WITH

_CAL = WITH + """,
e AS (SELECT appointment_id, hour(appointment_start)::DOUBLE AS hour,
             coalesce(hour(booking_ts), 0)::DOUBLE AS booking_hour,
             (isodow(appointment_date) - 1)::DOUBLE AS weekday,
             greatest(date_diff('day', booking_date, appointment_date), 0)::DOUBLE AS lead_days
      FROM appts WHERE appointment_status_id IN (1, 3)),
m AS (SELECT avg(lead_days) AS ml, avg(hour) AS mh, avg(booking_hour) AS mb, avg(weekday) AS mw FROM e),
a AS (
  SELECT appointment_id, 'lead_days' AS feature, lead_days AS value, 0.025 * (lead_days - ml) AS contribution FROM e, m
  UNION ALL SELECT appointment_id, 'hour', hour, 0.04 * (hour - mh) FROM e, m
  UNION ALL SELECT appointment_id, 'booking_hour', booking_hour, -0.01 * (booking_hour - mb) FROM e, m
  UNION ALL SELECT appointment_id, 'weekday', weekday, 0.03 * (weekday - mw) FROM e, m)
"""

LINEAR_ATTRIBUTIONS_SQL = _CAL + "SELECT * FROM a"

ATTRIBUTION_SUMMARY_SQL = _CAL + """,
g AS (SELECT feature, avg(abs(contribution)) AS importance FROM a GROUP BY feature),
gr AS (SELECT NULL::VARCHAR AS appointment_id, feature,
              row_number() OVER (ORDER BY importance DESC, feature)::INTEGER AS rank, importance FROM g),
pr AS (SELECT appointment_id, feature,
              row_number() OVER (PARTITION BY appointment_id ORDER BY abs(contribution) DESC, feature)::INTEGER AS rank,
              abs(contribution) AS importance FROM a)
SELECT * FROM gr WHERE rank <= 15 UNION ALL SELECT * FROM pr WHERE rank <= 12
"""

CLUSTER_STABILITY_SQL = WITH + """,
e AS (
  SELECT coalesce(a.booking_channel_id, 0) AS A,
         CASE WHEN d <= 3 THEN '0-3' WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30'
              ELSE '31+' END AS B,
         a.specialty_id AS C
  FROM (SELECT *, greatest(date_diff('day', booking_date, appointment_date), 0) AS d FROM appts) a
  JOIN dim_patient p USING (patient_id) WHERE a.appointment_status_id IN (1, 3)),
pairs AS (SELECT 'AB' AS pair, A::VARCHAR AS x, B::VARCHAR AS y FROM e
          UNION ALL SELECT 'AC', A::VARCHAR, C::VARCHAR FROM e
          UNION ALL SELECT 'BC', B::VARCHAR, C::VARCHAR FROM e),
cont AS (SELECT pair, x, y, count(*)::DOUBLE AS nij FROM pairs GROUP BY ALL),
s AS (
  SELECT c.pair, sum(nij * (nij - 1) / 2) AS sij, sum(nij) AS n,
         (SELECT sum(ai * (ai - 1) / 2) FROM (SELECT sum(nij) AS ai FROM cont c2 WHERE c2.pair = c.pair GROUP BY x)) AS sa,
         (SELECT sum(bj * (bj - 1) / 2) FROM (SELECT sum(nij) AS bj FROM cont c3 WHERE c3.pair = c.pair GROUP BY y)) AS sb
  FROM cont c GROUP BY c.pair),
r AS (SELECT pair, CASE WHEN 0.5 * (sa + sb) - sa * sb / (n * (n - 1) / 2) = 0 THEN 1.0
                        ELSE (sij - sa * sb / (n * (n - 1) / 2)) / (0.5 * (sa + sb) - sa * sb / (n * (n - 1) / 2)) END AS ari
      FROM s)
SELECT pair, ari, (SELECT avg(ari) FROM r) >= 0.7 AS stable FROM r
"""
