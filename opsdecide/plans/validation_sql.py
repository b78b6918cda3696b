"""Reference SQL (DuckDB dialect) for the scored-dataset validation."""

from opsdecide.plans.kpis_sql import WITH

VALIDATE_SCORED_DATASET_SQL = WITH + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY appointment_id, model
                                        ORDER BY scored_at DESC, p_no_show DESC NULLS LAST, p_treated DESC NULLS LAST,
                                                 true_benefit DESC NULLS LAST) AS rn
           FROM appointment_scores),
latest AS (SELECT * FROM ranked WHERE rn = 1),
j AS (SELECT l.model, l.p_no_show, a.appointment_status_id FROM latest l LEFT JOIN appts a USING (appointment_id)),
per AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE appointment_status_id IN (1, 3)) AS nl,
               count(*) FILTER (WHERE appointment_status_id = 3) AS pos,
               count(*) FILTER (WHERE p_no_show IS NULL) AS null_scores,
               count(*) FILTER (WHERE p_no_show < 0 OR p_no_show > 1) AS out_of_range
        FROM j GROUP BY model),
dup AS (SELECT model, count(*) - count(DISTINCT appointment_id) AS duplicate_ids FROM appointment_scores GROUP BY model),
due AS (SELECT appointment_id FROM appts WHERE appointment_status_id IN (1, 3) AND appointment_date >= DATE '2025-07-01'),
cov AS (SELECT m.model, count(*) AS due_n, count(l.appointment_id) AS hit
        FROM due CROSS JOIN (SELECT DISTINCT model FROM latest) m
        LEFT JOIN latest l ON l.appointment_id = due.appointment_id AND l.model = m.model GROUP BY m.model),
r AS (SELECT per.model, n, CASE WHEN nl > 0 THEN pos / nl END AS prevalence, nl, duplicate_ids, null_scores,
             out_of_range, CASE WHEN due_n > 0 THEN hit / due_n END AS coverage
      FROM per LEFT JOIN dup USING (model) LEFT JOIN cov USING (model)),
o AS (SELECT *, coalesce(abs(prevalence - 0.13) <= greatest(0.015, 2 * sqrt(0.13 * 0.87 / nl)), false) AS prevalence_ok
      FROM r)
SELECT model, n::BIGINT AS n, prevalence, prevalence_ok, duplicate_ids::BIGINT AS duplicate_ids,
       null_scores::BIGINT AS null_scores, out_of_range::BIGINT AS out_of_range, coverage,
       prevalence_ok AND null_scores = 0 AND out_of_range = 0 AND coalesce(coverage >= 0.99, false) AS passed
FROM o
"""
