"""Reference SQL (DuckDB dialect) for the score evaluation, uplift and policy jobs."""

from opsdecide.plans.kpis_sql import CURRENT_CTES

# Latest delivered score per (appointment, model) where it has a probability,
# and the scored attended / no-show appointments with their outcome.
SCORE_CTES = CURRENT_CTES + """,
scores_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY appointment_id, model
      ORDER BY scored_at DESC, p_no_show DESC, p_no_show DESC NULLS LAST, p_treated DESC NULLS LAST,
               true_benefit DESC NULLS LAST, scored_at DESC NULLS LAST) AS rn
    FROM appointment_scores)
  WHERE rn = 1 AND p_no_show IS NOT NULL
),
scored AS (
  SELECT s.appointment_id, s.model, s.p_no_show AS p,
         CASE WHEN a.appointment_status_id = 3 THEN 1 ELSE 0 END AS y,
         a.booking_channel_id, a.specialty_id
  FROM scores_latest s JOIN appts a USING (appointment_id)
  WHERE a.appointment_status_id IN (1, 3)
),
uplift_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY appointment_id, model
      ORDER BY scored_at DESC, p_no_show DESC, p_no_show DESC NULLS LAST, p_treated DESC NULLS LAST,
               true_benefit DESC NULLS LAST, scored_at DESC NULLS LAST) AS rn
    FROM appointment_scores)
  WHERE rn = 1 AND p_no_show IS NOT NULL AND p_treated IS NOT NULL
),
urows AS (SELECT appointment_id, model, p_no_show - p_treated AS uplift, true_benefit AS b FROM uplift_latest),
frame AS (
  SELECT appointment_id, p_no_show AS risk,
         CASE WHEN p_treated IS NULL THEN 0.055 ELSE p_no_show - p_treated END AS uplift,
         p_treated IS NULL AS uplift_imputed, true_benefit
  FROM scores_latest WHERE model = 'forest'
)
"""

W = "WITH " + SCORE_CTES

AUC_AP_CTE = """
, d AS (SELECT model, p, sum(y) AS pos, count(*) - sum(y) AS neg FROM scored GROUP BY model, p),
c AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model) AS tp_all, sum(neg) OVER (PARTITION BY model) AS tn_all
  FROM d WINDOW w AS (PARTITION BY model ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
aa AS (
  SELECT model,
         CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0
              THEN sum(pos * ((cum_neg - neg) + 0.5 * neg)) / (max(tp_all) * max(tn_all)) END AS auc,
         CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0
              THEN sum(CASE WHEN pos > 0 THEN pos * (tp_all - (cum_pos - pos))
                        / ((tp_all - (cum_pos - pos)) + (tn_all - (cum_neg - neg))) END) / max(tp_all) END AS ap
  FROM c GROUP BY model
)
"""

CLASSIFICATION_METRICS_SQL = W + AUC_AP_CTE + """
, b AS (
  SELECT model, count(*)::BIGINT AS n, sum(y)::BIGINT AS positives, avg((p - y) * (p - y)) AS brier,
         avg(-(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))))
           AS ll,
         count(*) FILTER (WHERE p >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND y = 1) AS fn
  FROM scored GROUP BY model
),
m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
  FROM b
)
SELECT m.model, n, positives, auc, ap, brier,
       CASE WHEN positives > 0 AND positives < n THEN ll END AS log_loss, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM m LEFT JOIN aa USING (model)
"""

CONFUSION_COUNTS_SQL = W + """
SELECT model, count(*) FILTER (WHERE p >= 0.5 AND y = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE p >= 0.5 AND y = 0)::BIGINT AS fp,
       count(*) FILTER (WHERE p < 0.5 AND y = 0)::BIGINT AS tn,
       count(*) FILTER (WHERE p < 0.5 AND y = 1)::BIGINT AS fn,
       (count(*) FILTER (WHERE p >= 0.5 AND y = 1) + count(*) FILTER (WHERE p < 0.5 AND y = 0)) / count(*)
         AS accuracy
FROM scored GROUP BY model
"""

TOP_FRACTION_CAPTURE_SQL = W + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY p DESC, appointment_id) AS rk,
               count(*) OVER (PARTITION BY model) AS n FROM scored),
g AS (SELECT model, max(n) AS n, greatest(1, ceil(max(n) * 0.1))::BIGINT AS k, sum(y) AS positives FROM r
      GROUP BY model)
SELECT g.model, g.k, (SELECT count(*) FROM r WHERE r.model = g.model AND r.rk <= g.k AND r.y = 1)::BIGINT
         AS positives_top,
       CASE WHEN positives > 0 THEN (SELECT count(*) FROM r WHERE r.model = g.model AND r.rk <= g.k AND r.y = 1)
                                     / positives END AS capture,
       (SELECT count(*) FROM r WHERE r.model = g.model AND r.rk <= g.k AND r.y = 1) / g.k AS rate_top,
       positives / n AS base_rate
FROM g
"""

RISK_DECILES_SQL = W + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY p, appointment_id) AS rk,
               count(*) OVER (PARTITION BY model) AS n FROM scored)
SELECT model, ceil(10 * rk / n)::INTEGER AS decile, count(*)::BIGINT AS n, avg(p) AS mean_p, avg(y) AS observed,
       sum(y)::BIGINT AS positives, avg(y) - avg(p) AS gap
FROM r GROUP BY 1, 2
"""

CALIBRATION_CURVE_SQL = W + """
, ok AS (SELECT model FROM scored GROUP BY model HAVING count(*) >= 10 AND sum(y) > 0 AND sum(y) < count(*)),
e AS (SELECT model, list_sort(list_distinct(quantile_cont(p, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))
             AS edges FROM scored WHERE model IN (SELECT model FROM ok) GROUP BY model),
b AS (SELECT s.*, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.p))::INTEGER AS bin
      FROM scored s JOIN e USING (model))
SELECT model, bin, avg(p) AS mean_p, avg(y) AS observed, count(*)::BIGINT AS n FROM b GROUP BY 1, 2
"""

SEGMENT_ERRORS_SQL = W + """
, f AS (SELECT * FROM scored WHERE model = 'forest'),
long AS (
  SELECT 'booking_channel_id' AS segment, CAST(booking_channel_id AS VARCHAR) AS value, p, y FROM f
  UNION ALL SELECT 'specialty_id', CAST(specialty_id AS VARCHAR), p, y FROM f
),
d AS (SELECT segment, value, p, sum(y) AS pos, count(*) - sum(y) AS neg FROM long GROUP BY ALL),
c AS (SELECT *, sum(neg) OVER (PARTITION BY segment, value ORDER BY p ROWS UNBOUNDED PRECEDING) AS cum_neg,
             sum(pos) OVER (PARTITION BY segment, value) AS tp_all, sum(neg) OVER (PARTITION BY segment, value) AS tn_all
      FROM d),
aa AS (SELECT segment, value,
              CASE WHEN max(tp_all) > 0 AND max(tn_all) > 0
                   THEN sum(pos * ((cum_neg - neg) + 0.5 * neg)) / (max(tp_all) * max(tn_all)) END AS auc
       FROM c GROUP BY ALL)
SELECT l.segment, l.value, count(*)::BIGINT AS n, sum(y)::BIGINT AS positives, avg(y) AS observed,
       avg(p) AS predicted, avg((p - y) * (p - y)) AS brier, any_value(aa.auc) AS auc,
       count(*) FILTER (WHERE p >= 0.5 AND y = 0)::BIGINT AS fp, count(*) FILTER (WHERE p < 0.5 AND y = 1)::BIGINT AS fn,
       count(*) FILTER (WHERE p >= 0.5 AND y = 0) / greatest(count(*) - sum(y), 1) AS fp_rate,
       count(*) FILTER (WHERE p < 0.5 AND y = 1) / greatest(sum(y), 1) AS fn_rate
FROM long l LEFT JOIN aa ON aa.segment = l.segment AND aa.value IS NOT DISTINCT FROM l.value
GROUP BY l.segment, l.value
"""

SPEARMAN_SQL = W + """
, a AS (SELECT appointment_id, p_no_show AS pa FROM scores_latest WHERE model = 'logistic'),
b AS (SELECT appointment_id, p_no_show AS pb FROM scores_latest WHERE model = 'forest'),
j AS (SELECT * FROM a JOIN b USING (appointment_id)),
r AS (SELECT (rank() OVER (ORDER BY pa) + count(*) OVER (PARTITION BY pa) - 1 + rank() OVER (ORDER BY pa)) / 2.0
               AS ra,
             (rank() OVER (ORDER BY pb) + count(*) OVER (PARTITION BY pb) - 1 + rank() OVER (ORDER BY pb)) / 2.0
               AS rb
      FROM j)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) < 2 OR stddev_pop(ra) = 0 OR stddev_pop(rb) = 0 OR corr(ra, rb) IS NULL THEN 0.0
            ELSE corr(ra, rb) END AS rho
FROM r
"""

RISK_BANDS_SQL = W + """
, f AS (SELECT appointment_id, p_no_show FROM scores_latest WHERE model = 'forest'),
s AS (SELECT appointment_id FROM f WHERE p_no_show >= 0.15 ORDER BY p_no_show DESC, appointment_id LIMIT 50)
SELECT appointment_id, p_no_show,
       CASE WHEN p_no_show >= 0.30 THEN 'high' WHEN p_no_show >= 0.15 THEN 'medium' ELSE 'low' END AS band,
       appointment_id IN (SELECT appointment_id FROM s) AS shortlisted
FROM f
"""

QINI_SQL = W + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY uplift DESC, appointment_id) AS rm,
               row_number() OVER (PARTITION BY model ORDER BY b DESC, appointment_id) AS rp,
               count(*) OVER (PARTITION BY model) AS n FROM urows),
g AS (SELECT model, max(n) AS n, sum(b) AS total,
             (sum(b * (n - rm + 1)) - (max(CASE WHEN rm = 1 THEN b END) + sum(b)) / 2) / (max(n) * max(n)) AS am,
             (sum(b * (n - rp + 1)) - (max(CASE WHEN rp = 1 THEN b END) + sum(b)) / 2) / (max(n) * max(n)) AS ap
      FROM r GROUP BY model),
q AS (SELECT *, total * (n * n - 1) / (2.0 * n * n * n) AS rnd FROM g)
SELECT model, n::BIGINT AS n,
       CASE WHEN abs(ap - rnd) < 1e-12 THEN 0.0 ELSE least(greatest((am - rnd) / (ap - rnd), -1.0), 1.0) END AS qini
FROM q
"""

UPLIFT_DECILES_SQL = W + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY uplift DESC, appointment_id) AS rk,
               count(*) OVER (PARTITION BY model) AS n FROM urows)
SELECT model, (1 + floor(10 * (rk - 1) / n))::INTEGER AS decile, count(*)::BIGINT AS n, avg(uplift) AS mean_uplift,
       avg(b) AS mean_benefit
FROM r GROUP BY 1, 2
"""

POLICY_VALUE_CURVE_SQL = W + """
, r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY uplift DESC, appointment_id) AS rk,
               count(*) OVER (PARTITION BY model) AS n FROM urows),
f AS (SELECT unnest([0.1, 0.2, 0.3, 0.5, 1.0]) AS fraction),
k AS (SELECT model, fraction, max(n) AS n, greatest(1, round_even(max(n) * fraction, 0))::BIGINT AS k, sum(b) AS tot
      FROM r, f GROUP BY model, fraction)
SELECT k.model, k.fraction, k.k,
       sum(r.b) FILTER (WHERE r.rk <= k.k) / k.k AS mean_benefit, sum(r.b) FILTER (WHERE r.rk <= k.k) AS total_benefit,
       k.k * k.tot / k.n AS random_total, k.tot AS treat_all_total, 0.0 AS treat_none_total
FROM k JOIN r USING (model) GROUP BY k.model, k.fraction, k.k, k.tot, k.n
"""

TREATMENT_EFFECTS_SQL = W + """
, rows AS (SELECT a.booking_channel_id, a.extra_reminder, CASE WHEN a.appointment_status_id = 3 THEN 1 ELSE 0 END AS y,
                  s.true_benefit
           FROM appts a JOIN (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY scored_at DESC,
                                    p_no_show DESC NULLS LAST) AS v FROM appointment_scores WHERE model = 'forest') s
                USING (appointment_id)
           WHERE s.v = 1 AND a.appointment_status_id IN (1, 3))
SELECT CASE WHEN grouping(booking_channel_id) = 1 THEN 'all' ELSE 'channel' END AS level, booking_channel_id,
       count(*)::BIGINT AS n, avg(true_benefit) AS mean_benefit, avg(extra_reminder::DOUBLE) AS treated_rate,
       avg(y::DOUBLE) FILTER (WHERE extra_reminder = 0) - avg(y::DOUBLE) FILTER (WHERE extra_reminder = 1)
         AS observed_diff
FROM rows GROUP BY GROUPING SETS ((booking_channel_id), ())
"""

COVARIATE_BALANCE_SQL = "WITH " + CURRENT_CTES + """
, rows AS (SELECT extra_reminder AS arm, greatest(appointment_date - booking_date, 0)::DOUBLE AS lead_days,
                  hour(appointment_start)::DOUBLE AS hour, reminder_sent::DOUBLE AS reminder_sent,
                  CASE WHEN coalesce(booking_channel_id, 0) = 1 THEN 1.0 ELSE 0.0 END AS web FROM appts),
long AS (SELECT arm, 'lead_days' AS covariate, lead_days AS v FROM rows UNION ALL
         SELECT arm, 'hour', hour FROM rows UNION ALL
         SELECT arm, 'reminder_sent', reminder_sent FROM rows UNION ALL
         SELECT arm, 'web', web FROM rows),
per AS (SELECT covariate, avg(v) FILTER (WHERE arm = 1) AS treated_mean, avg(v) FILTER (WHERE arm = 0) AS control_mean,
               coalesce(var_pop(v) FILTER (WHERE arm = 1), 0) AS vt, coalesce(var_pop(v) FILTER (WHERE arm = 0), 0) AS vc
        FROM long WHERE v IS NOT NULL GROUP BY covariate),
s AS (SELECT *, CASE WHEN sqrt((vt + vc) / 2) < 1e-12 THEN 0.0
                     ELSE (treated_mean - control_mean) / sqrt((vt + vc) / 2) END AS smd FROM per)
SELECT covariate, treated_mean, control_mean, smd, (SELECT avg(arm::DOUBLE) FROM rows) AS treated_rate,
       (SELECT max(abs(smd)) FROM s) < 0.35 AS balanced
FROM s
"""

THRESHOLD_SWEEP_SQL = W + """
, t AS (SELECT round(i / 20, 3) AS threshold FROM range(1, 20) r(i)),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY p DESC, appointment_id) AS rk FROM scored),
c AS (
  SELECT r.model, t.threshold, count(*) FILTER (WHERE r.p >= t.threshold) AS eligible,
         count(*) FILTER (WHERE r.p >= t.threshold AND r.rk <= 30) AS acted,
         count(*) FILTER (WHERE r.p >= t.threshold AND r.rk <= 30 AND r.y = 1) AS tp,
         count(*) FILTER (WHERE r.p >= t.threshold AND r.rk <= 30 AND r.y = 0) AS fp,
         sum(r.y) AS positives
  FROM r, t GROUP BY r.model, t.threshold
),
v AS (SELECT *, positives - tp AS fn, 10.0 * tp - fp - 5.0 * (positives - tp) AS net,
             CASE WHEN acted > 0 THEN tp / acted ELSE 0.0 END AS precision,
             CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall FROM c)
SELECT model, threshold, eligible::BIGINT AS eligible, acted::BIGINT AS acted, tp::BIGINT AS tp, fp::BIGINT AS fp,
       fn::BIGINT AS fn, net, net + 5.0 * positives AS gain, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       eligible > 30 AS binding
FROM v
"""

BEST_THRESHOLD_SQL = "WITH sweep AS (" + THRESHOLD_SWEEP_SQL + """),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY net DESC, f1 DESC, acted, threshold DESC)
                      AS rn FROM sweep) WHERE rn = 1),
w AS (SELECT model FROM b ORDER BY net DESC, CASE WHEN model = 'forest' THEN 0 ELSE 1 END, model DESC LIMIT 1)
SELECT model, threshold, net, f1, acted, model = (SELECT model FROM w) AS best_model FROM b
"""

DECISION_FRAME_SQL = W + """
SELECT appointment_id, risk, uplift, uplift_imputed, 10 * uplift AS benefit, 10 * uplift - 0.4 AS net,
       abs(risk - 0.5) AS margin, true_benefit
FROM frame
"""

COMPARE_POLICIES_SQL = W + """
, st AS (SELECT count(*) AS n, least(30, greatest(1, floor(0.2 * count(*))))::BIGINT AS k, avg(risk) AS mr,
                avg(uplift) AS mu, avg(10 * true_benefit - 0.4) AS mt, sum(10 * uplift - 0.4) AS sp,
                sum(10 * true_benefit - 0.4) AS stn FROM frame),
rr AS (SELECT *, row_number() OVER (ORDER BY risk DESC, appointment_id) AS rk FROM frame),
ru AS (SELECT *, row_number() OVER (ORDER BY uplift DESC, appointment_id) AS rk FROM frame),
sel AS (SELECT 'risk' AS policy, * FROM rr WHERE rk <= (SELECT k FROM st)
        UNION ALL SELECT 'uplift', * FROM ru WHERE rk <= (SELECT k FROM st)
        UNION ALL SELECT 'net_value', * FROM ru WHERE rk <= (SELECT k FROM st) AND 10 * uplift - 0.4 >= 0),
agg AS (SELECT policy, count(*) AS selected, avg(risk) AS mean_risk, avg(uplift) AS mean_uplift,
               sum(10 * uplift - 0.4) AS predicted_net, sum(10 * true_benefit - 0.4) AS true_net FROM sel GROUP BY policy),
pol AS (SELECT * FROM (VALUES ('none', 0), ('treat_all', 1), ('random', 2), ('risk', 3), ('uplift', 4),
                              ('net_value', 5)) t(policy, o)),
allp AS (
  SELECT pol.policy, pol.o,
         CASE pol.policy WHEN 'none' THEN 0 WHEN 'treat_all' THEN st.n WHEN 'random' THEN st.k
              ELSE coalesce(agg.selected, 0) END::BIGINT AS selected,
         CASE WHEN pol.policy = 'none' THEN NULL WHEN pol.policy IN ('treat_all', 'random') THEN st.mr
              ELSE agg.mean_risk END AS mean_risk,
         CASE WHEN pol.policy = 'none' THEN NULL WHEN pol.policy IN ('treat_all', 'random') THEN st.mu
              ELSE agg.mean_uplift END AS mean_uplift,
         CASE pol.policy WHEN 'none' THEN 0.0 WHEN 'treat_all' THEN st.sp WHEN 'random' THEN st.k * (10 * st.mu - 0.4)
              ELSE coalesce(agg.predicted_net, 0.0) END AS predicted_net,
         CASE pol.policy WHEN 'none' THEN 0.0 WHEN 'treat_all' THEN st.stn WHEN 'random' THEN st.k * st.mt
              ELSE coalesce(agg.true_net, 0.0) END AS true_net, st.k
  FROM pol CROSS JOIN st LEFT JOIN agg USING (policy)
),
win AS (SELECT policy FROM allp WHERE policy <> 'treat_all' ORDER BY true_net DESC, o LIMIT 1)
SELECT policy, selected, mean_risk, mean_uplift, predicted_net, true_net, selected >= k AS binding,
       policy = (SELECT policy FROM win) AS winner, 0.4 / 10 AS break_even
FROM allp
"""

POLICY_SENSITIVITY_GRID_SQL = W + """
, n AS (SELECT count(*) AS n FROM frame),
cells AS (SELECT c AS capacity, b AS benefit, co AS cost, q AS quality
          FROM unnest([10, 30, 50, 100]) t1(c), unnest([5.0, 10.0, 25.0]) t2(b),
               unnest([0.2, 0.4, 1.0, 2.0]) t3(co), unnest([0.0, 0.25, 0.5, 0.75, 1.0]) t4(q)),
qs AS (SELECT DISTINCT quality FROM cells),
rr AS (SELECT *, row_number() OVER (ORDER BY risk DESC, appointment_id) AS rk FROM frame),
rb AS (SELECT *, row_number() OVER (ORDER BY true_benefit DESC, appointment_id) AS rk FROM frame),
rq AS (SELECT qs.quality, f.*, (1 - qs.quality) * f.uplift + qs.quality * f.true_benefit AS blend,
              row_number() OVER (PARTITION BY qs.quality
                                 ORDER BY (1 - qs.quality) * f.uplift + qs.quality * f.true_benefit DESC,
                                          f.appointment_id) AS rk
       FROM frame f, qs),
v AS (
  SELECT c.*, least(c.capacity, (SELECT n FROM n)) AS k,
    coalesce((SELECT sum(c.benefit * true_benefit - c.cost) FROM rb
              WHERE rk <= least(c.capacity, (SELECT n FROM n)) AND c.benefit * true_benefit - c.cost >= 0), 0) AS best,
    coalesce((SELECT sum(c.benefit * true_benefit - c.cost) FROM rr
              WHERE rk <= least(c.capacity, (SELECT n FROM n))), 0) AS v_risk,
    coalesce((SELECT sum(c.benefit * true_benefit - c.cost) FROM rq
              WHERE rq.quality = c.quality AND rk <= least(c.capacity, (SELECT n FROM n))), 0) AS v_uplift,
    coalesce((SELECT sum(c.benefit * true_benefit - c.cost) FROM rq
              WHERE rq.quality = c.quality AND rk <= least(c.capacity, (SELECT n FROM n))
                AND c.benefit * blend - c.cost >= 0), 0) AS v_net
  FROM cells c
),
g AS (SELECT capacity::INTEGER AS capacity, benefit::DOUBLE AS benefit, cost::DOUBLE AS cost, quality::DOUBLE AS quality,
             best, best AS regret_none, best - v_risk AS regret_risk, best - v_uplift AS regret_uplift,
             best - v_net AS regret_net_value FROM v)
SELECT *, CASE WHEN round(regret_none, 9) <= least(round(regret_risk, 9), round(regret_uplift, 9),
                                                    round(regret_net_value, 9)) THEN 'none'
               WHEN round(regret_risk, 9) <= least(round(regret_uplift, 9), round(regret_net_value, 9)) THEN 'risk'
               WHEN round(regret_uplift, 9) <= round(regret_net_value, 9) THEN 'uplift'
               ELSE 'net_value' END AS winner
FROM g
"""

INTERVENTION_PLAN_SQL = W + """
, latest_any AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY appointment_id, model
      ORDER BY scored_at DESC, p_no_show DESC, p_no_show DESC NULLS LAST, p_treated DESC NULLS LAST,
               true_benefit DESC NULLS LAST, scored_at DESC NULLS LAST) AS rn
    FROM appointment_scores WHERE model = 'forest')
  WHERE rn = 1
),
top AS (SELECT appointment_id, least(greatest(coalesce(p_no_show, 0.0), 0.0), 1.0) AS risk FROM latest_any
        ORDER BY risk DESC, appointment_id LIMIT 200),
cat AS (SELECT * FROM (VALUES ('reminder', 0.35, 0.20, 0.75, 280.0), ('confirmation', 0.55, 0.30, 0.60, 480.0),
                              ('overbooking', 0.60, 0.12, 0.95, 100.0), ('waitlist', 0.40, 0.18, 0.85, 150.0))
        t(key, min_risk, eff, uptake, cost)),
m AS (SELECT t.appointment_id, t.risk, c.*, row_number() OVER (PARTITION BY t.appointment_id
                                                                ORDER BY c.eff * c.uptake - c.cost / 10000 DESC, c.key) AS pos
      FROM top t JOIN cat c ON c.min_risk <= t.risk AND t.risk <= 1.0),
nn AS (SELECT t.appointment_id, t.risk, c.*, row_number() OVER (PARTITION BY t.appointment_id
                                                                 ORDER BY abs(c.min_risk - t.risk), c.key) AS pos
       FROM top t, cat c WHERE t.appointment_id NOT IN (SELECT appointment_id FROM m)),
ch AS (SELECT m1.*, m2.key AS runner_up FROM m m1 LEFT JOIN m m2 ON m2.appointment_id = m1.appointment_id AND m2.pos = 2
       WHERE m1.pos = 1
       UNION ALL SELECT *, NULL FROM nn WHERE pos = 1),
s AS (SELECT *, risk * eff * uptake * 1.1 + CASE WHEN key = 'overbooking' THEN 0.05 ELSE 0 END AS slots FROM ch)
SELECT appointment_id, risk, key AS action, runner_up, slots, slots * 12500 - cost * uptake AS net,
       (0.6 * risk + 0.2) * greatest(slots * 12500 - cost * uptake, 0) AS priority
FROM s
"""
