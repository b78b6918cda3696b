"""Reference SQL (DuckDB dialect) for the daily series and the baseline forecasters."""

from opsdecide.plans.kpis_sql import WITH

_SERIES = WITH + """,
counts AS (SELECT specialty_id, appointment_date AS ds, count(*)::DOUBLE AS y FROM appts GROUP BY ALL),
spans AS (SELECT specialty_id, min(ds) AS lo, max(ds) AS hi FROM counts GROUP BY ALL),
series AS (
  SELECT s.specialty_id, d::DATE AS ds, coalesce(c.y, 0.0) AS y
  FROM spans s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
  LEFT JOIN counts c ON c.specialty_id = s.specialty_id AND c.ds = d::DATE),
indexed AS (SELECT *, row_number() OVER (PARTITION BY specialty_id ORDER BY ds) AS i,
                   count(*) OVER (PARTITION BY specialty_id) AS n FROM series)
"""

DAILY_SERIES_SQL = _SERIES + "SELECT specialty_id, ds, y FROM series"

FORECAST_NAIVE_SQL = _SERIES + """
SELECT specialty_id, (ds + INTERVAL (s) DAY)::DATE AS ds, s::INTEGER AS step, y AS yhat
FROM indexed, range(1, 15) r(s) WHERE i = n
"""

FORECAST_SEASONAL_NAIVE_SQL = _SERIES + """,
last AS (SELECT specialty_id, max(ds) AS last_ds FROM indexed GROUP BY ALL),
tail AS (SELECT specialty_id, y, i - (n - 7) AS pos FROM indexed WHERE n >= 7 AND i > n - 7)
SELECT t.specialty_id, (l.last_ds + INTERVAL (s) DAY)::DATE AS ds, s::INTEGER AS step, t.y AS yhat
FROM tail t JOIN last l USING (specialty_id), range(1, 15) r(s) WHERE t.pos = ((s - 1) % 7) + 1
"""

FORECAST_MOVING_AVERAGE_SQL = _SERIES + """,
last AS (SELECT specialty_id, max(ds) AS last_ds, avg(y) FILTER (WHERE i > n - 7) AS m, max(n) AS n
         FROM indexed GROUP BY ALL)
SELECT specialty_id, (last_ds + INTERVAL (s) DAY)::DATE AS ds, s::INTEGER AS step, m AS yhat
FROM last, range(1, 15) r(s) WHERE n >= 7
"""

_BACKTEST = _SERIES + """,
sizes AS (SELECT DISTINCT specialty_id, n, greatest(28, floor(0.7 * n))::BIGINT AS initial FROM indexed),
folds AS (SELECT specialty_id, f AS fold, initial + 7 * f AS train_n, n FROM sizes, range(0, 100000) r(f)
          WHERE initial + 7 * f <= n - 7),
bt AS (
  SELECT f.specialty_id, f.fold::INTEGER AS fold, h::INTEGER AS horizon, a.ds, a.y AS actual, p.y AS predicted
  FROM folds f, range(1, 8) r(h)
  JOIN indexed a ON a.specialty_id = f.specialty_id AND a.i = f.train_n + h
  JOIN indexed p ON p.specialty_id = f.specialty_id AND p.i = f.train_n - 7 + ((h - 1) % 7) + 1)
"""

ROLLING_BACKTEST_SQL = _BACKTEST + "SELECT * FROM bt"

FORECAST_METRICS_SQL = _BACKTEST + """,
scale AS (
  SELECT i1.specialty_id, greatest(avg(abs(i1.y - i0.y)), 1e-12) AS sc
  FROM indexed i1 JOIN indexed i0 ON i0.specialty_id = i1.specialty_id AND i0.i = i1.i - 7
  JOIN sizes s ON s.specialty_id = i1.specialty_id WHERE i1.i <= s.initial GROUP BY ALL),
e AS (SELECT *, predicted - actual AS err FROM bt),
pooled AS (SELECT specialty_id, 'pooled' AS level, NULL::INTEGER AS fold, avg(abs(err)) AS mae,
                  sqrt(avg(err * err)) AS rmse, 100 * sum(abs(err)) / (sum(abs(actual)) + 1e-8) AS wape,
                  avg(200 * abs(err) / (abs(actual) + abs(predicted) + 1e-8)) AS smape
           FROM e GROUP BY specialty_id),
per_fold AS (SELECT specialty_id, 'fold' AS level, fold, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse,
                    100 * sum(abs(err)) / (sum(abs(actual)) + 1e-8) AS wape,
                    avg(200 * abs(err) / (abs(actual) + abs(predicted) + 1e-8)) AS smape
             FROM e GROUP BY specialty_id, fold)
SELECT m.*, m.mae / s.sc AS mase FROM (SELECT * FROM pooled UNION ALL SELECT * FROM per_fold) m
JOIN scale s USING (specialty_id)
"""

_CANDIDATES = _SERIES + """,
sizes AS (SELECT DISTINCT specialty_id, n, greatest(56, floor(0.6 * n))::BIGINT AS initial FROM indexed),
folds AS (SELECT specialty_id, f AS fold, initial + 7 * f AS train_n, n FROM sizes, range(0, 100000) r(f)
          WHERE initial + 7 * f <= n - 7),
bt AS (
  SELECT f.specialty_id, m.model, m.ord, f.fold, h, a.y AS actual,
         CASE m.model
           WHEN 'naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = f.specialty_id AND z.i = f.train_n)
           WHEN 'seasonal_naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = f.specialty_id
                                       AND z.i = f.train_n - 7 + ((h - 1) % 7) + 1)
           ELSE (SELECT avg(y) FROM indexed z WHERE z.specialty_id = f.specialty_id
                 AND z.i > f.train_n - 7 AND z.i <= f.train_n) END AS predicted
  FROM folds f, range(1, 8) r(h),
       (VALUES ('naive', 0), ('seasonal_naive', 1), ('moving_average', 2)) m(model, ord)
  JOIN indexed a ON a.specialty_id = f.specialty_id AND a.i = f.train_n + h),
scale AS (
  SELECT i1.specialty_id, greatest(avg(abs(i1.y - i0.y)), 1e-12) AS sc
  FROM indexed i1 JOIN indexed i0 ON i0.specialty_id = i1.specialty_id AND i0.i = i1.i - 7
  JOIN sizes s ON s.specialty_id = i1.specialty_id WHERE i1.i <= s.initial GROUP BY ALL),
mase AS (SELECT b.specialty_id, model, ord, avg(abs(predicted - actual)) / sc AS mase
         FROM bt b JOIN scale USING (specialty_id) GROUP BY b.specialty_id, model, ord, sc),
choice AS (SELECT specialty_id, model, mase,
                  row_number() OVER (PARTITION BY specialty_id ORDER BY round(mase, 9), ord) AS rk FROM mase)
"""

SELECT_FORECASTER_SQL = _CANDIDATES + "SELECT specialty_id, model, mase FROM choice WHERE rk = 1"

DEMAND_FORECAST_SQL = _CANDIDATES + """,
last AS (SELECT specialty_id, max(ds) AS last_ds, max(n) AS n FROM indexed GROUP BY ALL),
fc AS (
  SELECT c.specialty_id, (l.last_ds + INTERVAL (s) DAY)::DATE AS ds, c.model,
         CASE c.model
           WHEN 'naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = c.specialty_id AND z.i = l.n)
           WHEN 'seasonal_naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = c.specialty_id
                                       AND z.i = l.n - 7 + ((s - 1) % 7) + 1)
           ELSE (SELECT avg(y) FROM indexed z WHERE z.specialty_id = c.specialty_id AND z.i > l.n - 7) END AS yhat
  FROM choice c JOIN last l USING (specialty_id), range(1, 15) r(s) WHERE c.rk = 1)
SELECT specialty_id, ds, yhat, model FROM fc
"""

FORECAST_DIAGNOSTICS_SQL = _BACKTEST + """,
e AS (SELECT *, abs(predicted - actual) AS ae, isodow(ds) AS wd FROM bt),
hz AS (SELECT specialty_id, horizon, avg(ae) AS m FROM e GROUP BY ALL),
wk AS (SELECT specialty_id, wd, avg(ae) AS m FROM e GROUP BY ALL),
wh AS (SELECT specialty_id, horizon FROM (SELECT *, row_number() OVER (PARTITION BY specialty_id
                                          ORDER BY m DESC, horizon) AS rk FROM hz) WHERE rk = 1),
ww AS (SELECT specialty_id, wd FROM (SELECT *, row_number() OVER (PARTITION BY specialty_id
                                     ORDER BY m DESC, wd) AS rk FROM wk) WHERE rk = 1),
z AS (SELECT specialty_id, avg(ae) FILTER (WHERE actual = 0) AS mae_zero,
             avg(ae) FILTER (WHERE actual <> 0) AS mae_nonzero,
             avg(CASE WHEN actual = 0 THEN 1.0 ELSE 0.0 END) AS zero_share FROM e GROUP BY ALL)
SELECT z.specialty_id, wh.horizon::INTEGER AS worst_horizon, ww.wd::INTEGER AS worst_weekday, mae_zero, mae_nonzero,
       zero_share,
       CASE WHEN zero_share >= 0.3 THEN 'sparse' WHEN mae_zero > mae_nonzero THEN 'zero_day_errors'
            ELSE 'level_shift' END AS cause
FROM z JOIN wh USING (specialty_id) JOIN ww USING (specialty_id)
"""

# The same choice of forecaster, from appointments before the first delivered score.
_PAST = _CANDIDATES.replace("FROM appts GROUP BY ALL", "FROM appts WHERE appointment_date < DATE '2025-07-01' GROUP BY ALL")

DEMAND_PRESSURE_SQL = _PAST + """,
last AS (SELECT specialty_id, max(ds) AS last_ds, max(n) AS n FROM indexed GROUP BY ALL),
until AS (SELECT max(appointment_date) AS d FROM appts WHERE appointment_id IN (SELECT appointment_id FROM appointment_scores)),
fc AS (
  SELECT c.specialty_id, (l.last_ds + INTERVAL (s) DAY)::DATE AS ds,
         CASE c.model
           WHEN 'naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = c.specialty_id AND z.i = l.n)
           WHEN 'seasonal_naive' THEN (SELECT y FROM indexed z WHERE z.specialty_id = c.specialty_id
                                       AND z.i = l.n - 7 + ((s - 1) % 7) + 1)
           ELSE (SELECT avg(y) FROM indexed z WHERE z.specialty_id = c.specialty_id AND z.i > l.n - 7) END AS demand
  FROM choice c JOIN last l USING (specialty_id), range(1, 2000) r(s), until
  WHERE c.rk = 1 AND l.last_ds + INTERVAL (s) DAY <= until.d),
cap AS (SELECT specialty_id, greatest(avg(demand), 1) AS capacity FROM fc GROUP BY ALL),
forest AS (SELECT appointment_id, least(greatest(coalesce(p_no_show, 0), 0), 1) AS risk
           FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id
                                              ORDER BY scored_at DESC, p_no_show DESC NULLS LAST) AS pos
                 FROM appointment_scores WHERE model = 'forest') WHERE pos = 1),
r AS (SELECT f.*, a.appointment_date, a.specialty_id, fc.demand, CASE WHEN fc.demand IS NOT NULL THEN capacity END AS capacity,
             coalesce(least(greatest(fc.demand / capacity, 0.5), 2.0), 1.0) AS pressure
      FROM forest f LEFT JOIN appts a USING (appointment_id) LEFT JOIN cap USING (specialty_id)
      LEFT JOIN fc ON fc.specialty_id = a.specialty_id AND fc.ds = a.appointment_date),
cat AS (SELECT * FROM (VALUES ('reminder', 0.35, 0.20, 0.75, 280.0), ('confirmation', 0.55, 0.30, 0.60, 480.0),
                              ('overbooking', 0.60, 0.12, 0.95, 100.0), ('waitlist', 0.40, 0.18, 0.85, 150.0))
        t(key, min_risk, eff, uptake, cost)),
act AS (SELECT * FROM (SELECT r.*, cat.*, row_number() OVER (
          PARTITION BY appointment_id ORDER BY min_risk > risk, CASE WHEN min_risk <= risk THEN cost / 10000 - eff * uptake
                                                                     ELSE min_risk - risk END, key) AS pos FROM r, cat) WHERE pos = 1),
s AS (SELECT *, (risk * eff * uptake * least(1.25, 0.85 + 0.25 * pressure) + CASE WHEN key = 'overbooking' THEN 0.05 ELSE 0 END)
                * 12500 - cost * uptake AS net FROM act)
SELECT appointment_id, appointment_date, specialty_id, demand, capacity, pressure,
       (0.6 * risk + 0.2 * pressure) * greatest(net, 0) AS priority FROM s
"""

FILL_MISSING_SQL = WITH + """,
l AS (SELECT a.specialty_id, billing_date AS ds, line_amount::DOUBLE AS amount
      FROM lines JOIN appts a USING (appointment_id) WHERE billing_status_id <> 3),
days AS (SELECT s.specialty_id, d::DATE AS ds FROM (SELECT DISTINCT specialty_id FROM l) s,
                generate_series((SELECT min(ds) FROM l), (SELECT max(ds) FROM l), INTERVAL 1 DAY) g(d)),
m AS (SELECT specialty_id, ds, avg(amount) AS y FROM l GROUP BY ALL)
SELECT specialty_id, ds, coalesce(m.y, (SELECT arg_max(y, ds) FROM m e WHERE e.specialty_id = days.specialty_id AND e.ds < days.ds),
                                  (SELECT arg_min(y, ds) FROM m f WHERE f.specialty_id = days.specialty_id)) AS y,
       m.y IS NULL AS filled
FROM days LEFT JOIN m USING (specialty_id, ds)
"""
