"""Reference SQL (DuckDB dialect) stating what the mart and KPI jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names.  The tests run them in DuckDB and compare the
results with the Spark jobs.
"""

# Current appointment and billing-line versions, cleaned as the mart cleans them.
CURRENT_CTES = """
appt_clean AS (
  SELECT appointment_id, patient_id, provider_id, specialty_id, coverage_id, appointment_status_id,
         booking_channel_id, appointment_date, appointment_start, booking_date, booking_ts,
         try_strptime(replace(trim(cancellation_ts), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS cancellation_ts,
         CASE WHEN regexp_full_match(trim(cancellation_reason_id), '[0-9]+')
              THEN CAST(trim(cancellation_reason_id) AS INTEGER) END AS cancellation_reason_id,
         reminder_sent, extra_reminder, updated_at,
         date_trunc('month', appointment_date)::DATE AS appointment_month
  FROM fact_appointment
),
appts AS (
  SELECT * FROM appt_clean QUALIFY row_number() OVER (
    PARTITION BY appointment_id
    ORDER BY updated_at DESC, appointment_status_id DESC, appointment_date DESC NULLS LAST,
             specialty_id DESC NULLS LAST, booking_channel_id DESC NULLS LAST, patient_id DESC NULLS LAST,
             provider_id DESC NULLS LAST, coverage_id DESC NULLS LAST, appointment_start DESC NULLS LAST,
             booking_date DESC NULLS LAST, extra_reminder DESC NULLS LAST, reminder_sent DESC NULLS LAST,
             cancellation_reason_id DESC NULLS LAST, cancellation_ts DESC NULLS LAST, booking_ts DESC NULLS LAST) = 1
),
line_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY billing_line_id
    ORDER BY updated_at DESC, line_amount DESC, appointment_id DESC NULLS LAST, billing_date DESC NULLS LAST,
             billing_status_id DESC NULLS LAST, currency DESC NULLS LAST) AS rn
  FROM fact_billing_line
),
lines AS (
  SELECT billing_line_id, appointment_id, billing_date, line_amount, billing_status_id, currency, updated_at
  FROM line_ranked WHERE rn = 1
)
"""

WITH = "WITH " + CURRENT_CTES

DAILY_KPIS_SQL = WITH + """
SELECT appointment_date, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE appointment_status_id = 1)::BIGINT AS attended,
       count(*) FILTER (WHERE appointment_status_id = 2)::BIGINT AS cancelled,
       count(*) FILTER (WHERE appointment_status_id = 3)::BIGINT AS no_show,
       round(count(*) FILTER (WHERE appointment_status_id = 3)::DOUBLE
             / nullif(count(*) FILTER (WHERE appointment_status_id IN (1, 3)), 0), 4) AS no_show_rate,
       round(count(*) FILTER (WHERE appointment_status_id = 2)::DOUBLE / count(*), 4) AS cancellation_rate
FROM appts GROUP BY appointment_date
"""

APPOINTMENT_BASE_SQL = WITH + """
SELECT a.appointment_id, a.patient_id, a.provider_id, p.provider_label, a.specialty_id, s.specialty_name,
       c.coverage_name, st.status_code, ch.channel_code, r.reason_code,
       a.appointment_date, a.appointment_start, a.booking_ts, a.cancellation_ts,
       CAST(strftime(a.appointment_date, '%Y%m%d') AS INTEGER) AS appointment_date_key,
       CAST(strftime(a.booking_date, '%Y%m%d') AS INTEGER) AS booking_date_key,
       CAST(strftime(a.cancellation_ts, '%Y%m%d') AS INTEGER) AS cancellation_date_key
FROM appts a
JOIN dim_appointment_status st USING (appointment_status_id)
JOIN dim_specialty s USING (specialty_id)
JOIN dim_coverage c USING (coverage_id)
JOIN dim_booking_channel ch USING (booking_channel_id)
JOIN dim_provider p USING (provider_id)
LEFT JOIN dim_cancellation_reason r USING (cancellation_reason_id)
"""

CALENDAR_DIM_SQL = """
WITH span AS (SELECT min(appointment_date) AS lo, max(appointment_date) AS hi FROM fact_appointment),
days AS (SELECT CAST(d AS DATE) AS date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       weekofyear(date)::INTEGER AS iso_week, isodow(date)::INTEGER AS day_of_week
FROM days
"""

FLATTEN_VISITS_SQL = WITH + """
SELECT a.appointment_id, a.appointment_date, a.appointment_status_id, a.patient_id, p.age_band, p.sex,
       a.provider_id, pr.provider_label, l.billing_line_id, l.line_amount, l.billing_status_id
FROM appts a
LEFT JOIN dim_patient p USING (patient_id)
LEFT JOIN dim_provider pr USING (provider_id)
LEFT JOIN lines l ON l.appointment_id = a.appointment_id
"""

SLICE_APPOINTMENTS_SQL = WITH + """
SELECT a.appointment_id, a.appointment_date, a.specialty_id, a.booking_channel_id, a.appointment_status_id,
       (SELECT count(DISTINCT l.billing_line_id) FROM lines l WHERE l.appointment_id = a.appointment_id)::BIGINT
         AS line_count
FROM appts a
WHERE a.appointment_date BETWEEN DATE '2024-03-01' AND DATE '2024-05-31'
  AND a.specialty_id IN (1, 3) AND a.booking_channel_id IN (1, 2)
"""

ELIGIBLE_POPULATION_SQL = WITH + """
SELECT a.appointment_id, a.patient_id, a.provider_id, a.specialty_id, a.booking_channel_id, a.coverage_id,
       p.age_band, p.sex, a.appointment_date, CASE WHEN a.appointment_status_id = 3 THEN 1 ELSE 0 END AS label
FROM appts a JOIN dim_patient p USING (patient_id)
WHERE a.appointment_status_id IN (1, 3)
"""

SEGMENT_BINS_SQL = WITH + """
, elig AS (SELECT * FROM appts WHERE appointment_status_id IN (1, 3)),
firsts AS (
  SELECT patient_id, min((appointment_date, appointment_start, appointment_id)) AS f
  FROM elig WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT e.appointment_id,
       CASE WHEN greatest(e.appointment_date - e.booking_date, 0) <= 3 THEN '0-3'
            WHEN greatest(e.appointment_date - e.booking_date, 0) <= 7 THEN '4-7'
            WHEN greatest(e.appointment_date - e.booking_date, 0) <= 14 THEN '8-14'
            WHEN greatest(e.appointment_date - e.booking_date, 0) <= 30 THEN '15-30' ELSE '31+' END AS lead_band,
       CASE WHEN hour(e.appointment_start) < 12 THEN '8-11'
            WHEN hour(e.appointment_start) < 15 THEN '12-14' ELSE '15-17' END AS hour_band,
       CASE WHEN e.patient_id IS NULL OR f.f = (e.appointment_date, e.appointment_start, e.appointment_id)
            THEN 'first' ELSE 'repeat' END AS visit,
       coalesce(s.specialty_name, CAST(e.specialty_id AS VARCHAR)) AS specialty
FROM elig e LEFT JOIN firsts f USING (patient_id) LEFT JOIN dim_specialty s USING (specialty_id)
"""

MONTHLY_KPIS_BY_SPECIALTY_SQL = WITH + """
, counts AS (
  SELECT date_trunc('month', appointment_date)::DATE AS month, specialty_id, count(*)::BIGINT AS total,
         count(*) FILTER (WHERE appointment_status_id = 1)::BIGINT AS attended,
         count(*) FILTER (WHERE appointment_status_id = 2)::BIGINT AS cancelled,
         count(*) FILTER (WHERE appointment_status_id = 3)::BIGINT AS no_show
  FROM appts GROUP BY 1, 2
),
rev AS (
  SELECT date_trunc('month', l.billing_date)::DATE AS month, a.specialty_id, sum(l.line_amount) AS revenue
  FROM lines l JOIN appts a USING (appointment_id) WHERE l.billing_status_id <> 3 GROUP BY 1, 2
)
SELECT c.month, c.specialty_id, s.specialty_name, c.total, c.attended, c.cancelled, c.no_show,
       round(c.no_show::DOUBLE / nullif(c.attended + c.no_show, 0), 4) AS no_show_rate,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM counts c JOIN dim_specialty s USING (specialty_id)
LEFT JOIN rev r ON r.month = c.month AND r.specialty_id = c.specialty_id
"""

MONTHLY_KPIS_BY_PROVIDER_SQL = WITH + """
, counts AS (
  SELECT date_trunc('month', appointment_date)::DATE AS month, provider_id, count(*)::BIGINT AS total,
         count(*) FILTER (WHERE appointment_status_id = 1)::BIGINT AS attended,
         count(*) FILTER (WHERE appointment_status_id = 2)::BIGINT AS cancelled,
         count(*) FILTER (WHERE appointment_status_id = 3)::BIGINT AS no_show
  FROM appts GROUP BY 1, 2
),
rev AS (
  SELECT date_trunc('month', l.billing_date)::DATE AS month, a.provider_id, sum(l.line_amount) AS revenue
  FROM lines l JOIN appts a USING (appointment_id) WHERE l.billing_status_id <> 3 GROUP BY 1, 2
)
SELECT c.month, c.provider_id, p.provider_label, p.primary_specialty_id, c.total, c.attended, c.cancelled,
       c.no_show, round(c.no_show::DOUBLE / nullif(c.attended + c.no_show, 0), 4) AS no_show_rate,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM counts c JOIN dim_provider p USING (provider_id)
LEFT JOIN rev r ON r.month = c.month AND r.provider_id = c.provider_id
"""

REVENUE_BRIDGE_SQL = WITH + """
, per AS (
  SELECT appointment_id,
         sum(line_amount) FILTER (WHERE billing_status_id = 1) AS issued,
         sum(line_amount) FILTER (WHERE billing_status_id = 2) AS pending,
         sum(line_amount) FILTER (WHERE billing_status_id = 4) AS paid,
         sum(line_amount) FILTER (WHERE billing_status_id = 3) AS void,
         sum(line_amount) FILTER (WHERE billing_status_id <> 3) AS non_void,
         count(*) AS n, count(*) FILTER (WHERE billing_status_id = 2) AS n_pending
  FROM lines WHERE appointment_id IS NOT NULL GROUP BY appointment_id
)
SELECT a.appointment_id, a.appointment_date, a.specialty_id, a.provider_id, a.appointment_status_id,
       CAST(coalesce(issued, 0) AS DECIMAL(18,2)) AS revenue_issued,
       CAST(coalesce(pending, 0) AS DECIMAL(18,2)) AS revenue_pending,
       CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS revenue_paid,
       CAST(coalesce(void, 0) AS DECIMAL(18,2)) AS revenue_void,
       CAST(coalesce(non_void, 0) AS DECIMAL(18,2)) AS revenue_non_void,
       coalesce(n, 0)::BIGINT AS line_count,
       CASE WHEN a.appointment_status_id = 1 AND coalesce(n, 0) = 0 THEN 'ATTENDED_NO_BILLING'
            WHEN a.appointment_status_id = 1 AND coalesce(n_pending, 0) > 0 THEN 'ATTENDED_WITH_PENDING'
            WHEN a.appointment_status_id = 1 THEN 'ATTENDED_WITH_BILLING'
            ELSE 'NOT_APPLICABLE' END AS bucket
FROM appts a LEFT JOIN per USING (appointment_id)
"""

EXECUTIVE_KPIS_SQL = WITH + """
, per AS (
  SELECT appointment_id, sum(line_amount) FILTER (WHERE billing_status_id <> 3) AS non_void, count(*) AS n
  FROM lines WHERE appointment_id IS NOT NULL GROUP BY appointment_id
),
j AS (SELECT a.appointment_status_id AS s, per.non_void, per.n FROM appts a LEFT JOIN per USING (appointment_id))
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE s = 1)::BIGINT AS attended,
       count(*) FILTER (WHERE s = 2)::BIGINT AS cancelled,
       count(*) FILTER (WHERE s = 3)::BIGINT AS no_show,
       (count(*) FILTER (WHERE s = 3))::DOUBLE / nullif(count(*) FILTER (WHERE s IN (1, 3)), 0) AS no_show_rate,
       (count(*) FILTER (WHERE s = 2))::DOUBLE / nullif(count(*), 0) AS cancellation_rate,
       CAST(coalesce(sum(non_void), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE s = 1 AND n IS NULL)::BIGINT AS unbilled_attended,
       count(*) FILTER (WHERE s = 1 AND n IS NULL)
         * coalesce(avg(CAST(coalesce(non_void, 0) AS DOUBLE)) FILTER (WHERE s = 1 AND n IS NOT NULL), 0)
         AS unbilled_value
FROM j
"""

NO_SHOW_BY_SEGMENT_SQL = WITH + """
SELECT s.specialty_name,
       count(*) FILTER (WHERE a.appointment_status_id = 1)::BIGINT AS attended,
       count(*) FILTER (WHERE a.appointment_status_id = 3)::BIGINT AS no_show,
       count(*)::BIGINT AS eligible,
       round((count(*) FILTER (WHERE a.appointment_status_id = 3))::DOUBLE / count(*), 4) AS no_show_rate
FROM appts a JOIN dim_specialty s USING (specialty_id)
WHERE a.appointment_status_id IN (1, 3)
GROUP BY s.specialty_name HAVING count(*) >= 5
"""

CANCELLATIONS_BY_CHANNEL_SQL = WITH + """
SELECT ch.channel_code, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE a.appointment_status_id = 2)::BIGINT AS cancelled,
       round((count(*) FILTER (WHERE a.appointment_status_id = 2))::DOUBLE / count(*), 4) AS cancellation_rate
FROM appts a JOIN dim_booking_channel ch USING (booking_channel_id)
GROUP BY ch.channel_code ORDER BY cancelled DESC, channel_code
"""

ATTENDED_BY_PERIOD_SQL = WITH + """
SELECT date_trunc('week', appointment_date)::DATE AS week_start, provider_id, count(*)::BIGINT AS attended
FROM appts WHERE appointment_status_id = 1 GROUP BY 1, 2
"""

BILLED_BY_MONTH_SQL = WITH + """
SELECT date_trunc('month', billing_date)::DATE AS month,
       CAST(coalesce(sum(line_amount) FILTER (WHERE billing_status_id <> 3), 0) AS DECIMAL(18,2)) AS revenue
FROM lines GROUP BY 1
"""

RECONCILIATION_SUMMARY_SQL = "WITH bridge AS (" + REVENUE_BRIDGE_SQL + """)
SELECT bucket, count(*)::BIGINT AS appointments, CAST(sum(revenue_non_void) AS DECIMAL(18,2)) AS revenue
FROM bridge GROUP BY bucket ORDER BY appointments DESC, bucket
"""

UNBILLED_DETAIL_SQL = WITH + """
SELECT a.appointment_id, a.appointment_date, s.specialty_name, p.provider_label, ch.channel_code
FROM appts a
LEFT JOIN dim_specialty s USING (specialty_id)
LEFT JOIN dim_provider p USING (provider_id)
LEFT JOIN dim_booking_channel ch USING (booking_channel_id)
WHERE a.appointment_status_id = 1
  AND NOT EXISTS (SELECT 1 FROM lines l WHERE l.appointment_id = a.appointment_id)
ORDER BY a.appointment_date, a.appointment_id
"""

ATTENDED_VS_BILLED_SQL = WITH + """
, per AS (SELECT appointment_id, sum(line_amount) AS rev FROM lines WHERE billing_status_id <> 3
          GROUP BY appointment_id)
SELECT date_trunc('month', a.appointment_date)::DATE AS month, count(*)::BIGINT AS attended,
       CAST(coalesce(sum(per.rev), 0) AS DECIMAL(18,2)) AS revenue
FROM appts a LEFT JOIN per USING (appointment_id) WHERE a.appointment_status_id = 1 GROUP BY 1
"""

AVG_REVENUE_PER_APPOINTMENT_SQL = WITH + """
, per AS (
  SELECT l.appointment_id, sum(l.line_amount) AS rev FROM lines l JOIN appts a USING (appointment_id)
  WHERE l.billing_status_id <> 3 GROUP BY l.appointment_id HAVING sum(l.line_amount) > 0
)
SELECT coalesce(avg(CAST(rev AS DOUBLE)), 12500.0) AS avg_revenue,
       CASE WHEN count(*) = 0 THEN 'fallback_constant' ELSE 'billing' END AS source
FROM per
"""

REVENUE_PER_ATTENDED_SQL = WITH + """
, att AS (SELECT * FROM appts WHERE appointment_status_id = 1),
n AS (SELECT count(*)::BIGINT AS attended FROM att
      WHERE appointment_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
r AS (SELECT CAST(coalesce(sum(line_amount), 0) AS DECIMAL(18,2)) AS revenue FROM lines
      WHERE billing_status_id <> 3 AND billing_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
        AND appointment_id IN (SELECT appointment_id FROM att))
SELECT attended, revenue, CAST(revenue AS DOUBLE) / nullif(attended, 0) AS revenue_per_attended FROM n, r
"""

LATE_CANCELLATION_RATE_SQL = WITH + """
SELECT specialty_id, count(*)::BIGINT AS cancelled,
       count(*) FILTER (WHERE cancellation_ts IS NOT NULL
                        AND epoch(appointment_start) - epoch(cancellation_ts) < 86400)::BIGINT AS late,
       (count(*) FILTER (WHERE cancellation_ts IS NOT NULL
                         AND epoch(appointment_start) - epoch(cancellation_ts) < 86400))::DOUBLE / count(*)
         AS late_rate
FROM appts WHERE appointment_status_id = 2 GROUP BY specialty_id
"""

OCCUPANCY_PROXY_SQL = WITH + """
SELECT provider_id, appointment_date, count(*)::BIGINT AS booked, count(*) / 16.0 AS occupancy_proxy,
       'proxy' AS label
FROM appts WHERE appointment_status_id <> 2 GROUP BY 1, 2
"""

VOLUME_MIX_SQL = WITH + """
, c AS (SELECT date_trunc('month', booking_date)::DATE AS period, booking_channel_id, count(*) AS n
        FROM appts GROUP BY 1, 2)
SELECT period, booking_channel_id, n::BIGINT AS appointments, n / sum(n) OVER (PARTITION BY period) AS share
FROM c
"""

RATE_MATRIX_SQL = WITH + """
SELECT isodow(appointment_date)::INTEGER AS weekday, specialty_id, count(*)::BIGINT AS total,
       (count(*) FILTER (WHERE appointment_status_id = 3))::DOUBLE
         / nullif(count(*) FILTER (WHERE appointment_status_id IN (1, 3)), 0) AS no_show_rate,
       (count(*) FILTER (WHERE appointment_status_id = 2))::DOUBLE / count(*) AS cancellation_rate
FROM appts GROUP BY 1, 2
"""

FLAT_TABLE_KPIS_SQL = WITH + """
, v AS (
  SELECT a.appointment_id, lower(trim(st.status_code)) AS status, s.specialty_name, c.coverage_name,
         l.line_amount, l.billing_status_id
  FROM appts a
  LEFT JOIN lines l ON l.appointment_id = a.appointment_id
  LEFT JOIN dim_appointment_status st USING (appointment_status_id)
  LEFT JOIN dim_specialty s USING (specialty_id)
  LEFT JOIN dim_coverage c USING (coverage_id)
),
ms AS (SELECT specialty_name FROM v WHERE specialty_name IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, specialty_name LIMIT 1),
mc AS (SELECT coverage_name FROM v WHERE coverage_name IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, coverage_name LIMIT 1),
sp AS (SELECT specialty_name, sum(line_amount) FILTER (WHERE line_amount > 0 AND billing_status_id <> 3) AS pos FROM v GROUP BY 1)
SELECT 100.0 * count(*) FILTER (WHERE status = 'attended') / count(*) AS attended_pct,
       100.0 * count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancelled_pct,
       100.0 * count(*) FILTER (WHERE status = 'no_show') / count(*) AS no_show_pct,
       (SELECT specialty_name FROM ms) AS modal_specialty,
       (SELECT coverage_name FROM mc) AS modal_coverage,
       CAST(coalesce(sum(line_amount) FILTER (WHERE billing_status_id <> 3), 0) AS DECIMAL(18,2)) AS net_revenue,
       (SELECT CASE WHEN sum(pos) > 0 THEN CAST(max(pos) / sum(pos) AS DOUBLE) END FROM sp) AS top_specialty_share
FROM v
"""
