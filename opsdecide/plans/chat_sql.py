"""Reference SQL (DuckDB dialect) for the answer-log jobs that SQL can state."""

_DISTINCT = "WITH s AS (SELECT DISTINCT * FROM answer_samples)\n"

_NORM = "rtrim(regexp_replace(lower(regexp_replace(coalesce({c}, ''), '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g'), ';')"

AUDIT_SQL_TEXT_SQL = _DISTINCT + f"""
SELECT sample_id, run_id,
       CASE WHEN length(sql_error) > 0 THEN 0.0
            WHEN ({_NORM.format(c='response_sql')} LIKE 'select%' OR {_NORM.format(c='response_sql')} LIKE 'with%')
                 AND NOT regexp_matches({_NORM.format(c='response_sql')},
                                        '\\b(delete|drop|insert|alter|update|truncate|create)\\b')
            THEN 1.0 ELSE 0.0 END AS validity,
       CASE WHEN {_NORM.format(c='expected_sql')} = '' THEN NULL
            WHEN {_NORM.format(c='response_sql')} = {_NORM.format(c='expected_sql')} THEN 1.0 ELSE 0.0 END AS accuracy
FROM s
"""

RECENT_RUNS_SQL = _DISTINCT + """
SELECT run_id, max(run_ts) AS run_ts, max(model_name) AS model_name, count(DISTINCT sample_id)::BIGINT AS samples
FROM s GROUP BY run_id ORDER BY run_ts DESC, run_id DESC LIMIT 10
"""

CHAT_TO_SAMPLES_SQL = """
WITH r AS (SELECT conv_id, turn, role, min(text) AS text FROM conversations
           WHERE turn IS NOT NULL AND role IN ('user', 'assistant') GROUP BY conv_id, turn, role),
q AS (SELECT *, row_number() OVER w AS n, lead(turn) OVER w AS next_turn FROM r WHERE role = 'user'
      WINDOW w AS (PARTITION BY conv_id ORDER BY turn)),
a AS (SELECT q.conv_id, q.n, r.text, row_number() OVER (PARTITION BY q.conv_id, q.n ORDER BY r.turn) AS pos
      FROM q JOIN r ON r.conv_id IS NOT DISTINCT FROM q.conv_id AND r.role = 'assistant' AND r.turn > q.turn
                   AND (q.next_turn IS NULL OR r.turn < q.next_turn))
SELECT q.conv_id || '_turn_' || q.n AS sample_id, q.conv_id, coalesce(q.text, '') AS query, a.text AS response_text,
       coalesce(q.text, '') AS expected_text, coalesce(q.text, '') AS evidence_text
FROM q LEFT JOIN a ON a.conv_id IS NOT DISTINCT FROM q.conv_id AND a.n = q.n AND a.pos = 1
"""
