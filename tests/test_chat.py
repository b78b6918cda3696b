"""Answer scoring against a plain-Python statement of each metric, plus chunking and retrieval."""

from __future__ import annotations

import difflib
import hashlib
import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsdecide.operators import answers
from opsdecide.operators import text as tx
from opsdecide.plans import chat
from tests.compare import assert_same

STOP = set(answers.STOP_WORDS)
WEIGHTS = answers.METRIC_WEIGHTS


def _norm_sql(s):
    return re.sub(r"\s+", " ", (s or "").strip().lower()).rstrip(";")


def _read_only(s):
    t = _norm_sql(s)
    return (t.startswith("select") or t.startswith("with")) and not re.search(
        r"\b(delete|drop|insert|alter|update|truncate|create)\b", t)


def _tokens(t):
    return {w for w in re.findall(r"[a-z0-9_]+", (t or "").lower()) if len(w) > 1 and w not in STOP}


def _faith(ans, ev):
    if not (ev or "").strip() or not _tokens(ev):
        return None
    if not (ans or "").strip() or not _tokens(ans):
        return 0.0
    return len(_tokens(ans) & _tokens(ev)) / len(_tokens(ans))


def _sim(ans, exp):
    if not (exp or "").strip():
        return None
    if not (ans or "").strip():
        return 0.0
    ratio = difflib.SequenceMatcher(a=ans.strip().lower(), b=exp.strip().lower()).ratio()
    a, b = _tokens(ans), _tokens(exp)
    jac = 0.0 if not a or not b else len(a & b) / len(a | b)
    return max(0.0, min(1.0, 0.5 * ratio + 0.5 * jac))


def _score(m):
    live = {k: v for k, v in m.items() if v is not None}
    return sum(WEIGHTS[k] * v for k, v in live.items()) / sum(WEIGHTS[k] for k in live) if live else None


def _expected(rows):
    out, per_run = [], {}
    for r in rows:
        m = {"validity": 0.0 if r.sql_error else (1.0 if _read_only(r.response_sql) else 0.0),
             "accuracy": None if not _norm_sql(r.expected_sql) else float(
                 _norm_sql(r.response_sql) == _norm_sql(r.expected_sql)),
             "similarity": _sim(r.response_text, r.expected_text),
             "faithfulness": _faith(r.response_text, r.evidence_text)}
        out.append((r.run_id, r.sample_id, *m.values(), _score(m)))
        per_run.setdefault(r.run_id, []).append(m)
    for run, ms in per_run.items():
        avg = {}
        for k in WEIGHTS:
            vals = [m[k] for m in ms if m[k] is not None]
            avg[k] = sum(vals) / len(vals) if vals else None
        out.append((run, None, *avg.values(), _score(avg)))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answer_evaluation_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/answer_samples.parquet").distinct().collect()
    got = chat.answer_evaluation(spark, data_dir)
    assert_same((got.columns, [tuple(r) for r in got.collect()]),
                (["run_id", "sample_id", "validity", "accuracy", "similarity", "faithfulness", "score"],
                 _expected(rows)))


def _parse(raw):
    cleaned = (raw or "").strip()
    if cleaned.startswith("```"):
        cleaned = re.sub(r"^```(?:json)?\s*", "", cleaned)
        cleaned = re.sub(r"\s*```$", "", cleaned)
    obj = None
    try:
        obj = json.loads(cleaned)
    except json.JSONDecodeError:
        m = re.search(r"\{.*\}", cleaned, flags=re.DOTALL)
        if m:
            try:
                obj = json.loads(m.group())
            except json.JSONDecodeError:
                obj = None
    if not isinstance(obj, dict):
        return False, (raw or "").strip(), None
    sql = obj.get("sql")
    return True, obj.get("answer") or "", sql if sql is not None and _read_only(sql) else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_responses_matches_plain_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/answer_samples.parquet").distinct().collect()
    expected = []
    for r in rows:
        parsed, answer, sql = _parse(r.raw_response)
        n = len(r.raw_response or "")
        expected.append((r.sample_id, parsed, answer, sql, 0 if n == 0 else max(1, n // 4)))
    got = chat.parse_responses(spark, data_dir)
    assert_same((got.columns, [tuple(r) for r in got.collect()]),
                (["sample_id", "parsed", "answer", "sql", "tokens"], expected))


def test_parse_responses_hand_cases(spark):
    # Model outputs made up for the test: fenced, wrapped in prose, cut off, unsafe.
    raws = [("a", '```json\n{"answer": "ok", "sql": "SELECT 1;"}\n```'),
            ("b", 'Here it is: {"answer": "x", "sql": "DROP TABLE t"} thanks'),
            ("c", '{"answer": "cut'),
            ("d", "")]
    df = spark.createDataFrame(raws, "sample_id string, raw_response string")
    got = {r.sample_id: tuple(r)[1:] for r in answers.parse_responses(df).collect()}
    assert got["a"] == (True, "ok", "SELECT 1;", len(raws[0][1]) // 4)
    assert got["b"] == (True, "x", None, len(raws[1][1]) // 4)
    assert got["c"] == (False, '{"answer": "cut', None, 3)
    assert got["d"] == (False, "", None, 0)


def test_chunks_are_stretches_of_their_text_and_cover_it():
    text = ("".join(f"Línea {i} de evidencia.\n" for i in range(30)) + "\n\n"
            + " ".join(f"palabra{i}" for i in range(400)) + "\n\n" + "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(40)))
    chunks = tx.split_text(text, 900, 120)
    assert all(0 < len(c) <= 900 and c in text for c in chunks)
    covered = np.zeros(len(text), dtype=bool)
    prev = -1
    for c in chunks:
        start = text.find(c, prev + 1)
        assert start >= 0
        covered[start:start + len(c)] = True
        prev = start
    assert all(covered[i] for i, ch in enumerate(text) if not ch.isspace())


def test_nearest_chunks_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    cv = rng.normal(size=(300, 8))
    qv = rng.normal(size=(40, 8))
    chunks = spark.createDataFrame([(f"c{i:03d}", [float(x) for x in v]) for i, v in enumerate(cv)],
                                   "chunk_id string, vector array<double>")
    queries = spark.createDataFrame([(f"q{i:02d}", [float(x) for x in v]) for i, v in enumerate(qv)],
                                    "query_id string, vector array<double>")
    got = {(r.query_id, r.rank): r.chunk_id for r in tx.nearest_chunks(queries, chunks, 5, block_rows=64).collect()}
    for i, q in enumerate(qv):
        d = np.sqrt(((cv - q) ** 2).sum(1))
        best = sorted(range(len(cv)), key=lambda j: (round(d[j], 9), f"c{j:03d}"))[:5]
        assert [got[(f"q{i:02d}", r)] for r in range(1, 6)] == [f"c{j:03d}" for j in best]


def test_bounds_of_cells_skip_far_ones_and_miss_nothing(spark):
    rng = np.random.default_rng(4)
    places = rng.normal(size=(6, 12)) * 8
    cv = places[rng.integers(0, 6, 500)] + rng.normal(size=(500, 12))
    cv[100:140] = cv[7]
    chunks = spark.createDataFrame([(f"c{i:03d}", v.tolist()) for i, v in enumerate(cv)], "chunk_id string, vector array<double>")
    placed = tx._place(chunks, 20)
    cells = tx.Cells(tx._boxes(placed))
    members = {r.chunk_id: r.cell for r in placed.collect()}
    assert cells.sizes.sum() == 500
    queries = places[rng.integers(0, 6, 30)] + rng.normal(size=(30, 12))
    looked_at = 0
    for q in queries:
        bound = dict(zip(cells.ids, cells.bounds(q)))
        distance = np.sqrt(((cv - q) ** 2).sum(1))
        assert all(bound[members[f"c{i:03d}"]] <= d for i, d in enumerate(distance))
        assert cells.sizes[np.isin(cells.ids, cells.ids[cells.first(q, 50)])].sum() >= 50
        looked_at += cells.sizes[cells.bounds(q) <= np.sort(distance)[4]].sum()
    assert looked_at < 0.4 * 30 * 500
    table = spark.createDataFrame([(f"q{i:02d}", q.tolist()) for i, q in enumerate(queries)], "query_id string, vector array<double>")
    found = {(r.query_id, r.rank): r.chunk_id for r in tx.nearest_chunks(table, chunks, 45, block_rows=30, cells=20).collect()}
    for i, q in enumerate(queries):
        order = sorted((round(d, 9), f"c{j:03d}") for j, d in enumerate(np.sqrt(((cv - q) ** 2).sum(1))))
        assert [found[f"q{i:02d}", r] for r in range(1, 46)] == [c for _, c in order[:45]]
    few = tx.nearest_chunks(table.limit(1), chunks.limit(3), 5)
    assert few.count() == 3 and tx.nearest_chunks(table, chunks.limit(0), 5).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["audit_sql_text", "recent_runs"])
def test_matches_reference_sql(spark, request, folder, name):
    from opsdecide.plans import chat_sql
    from tests.compare import duck_rows, spark_rows
    from tests.conftest import duck_views
    data_dir = request.getfixturevalue(folder)
    sql = getattr(chat_sql, name.upper() + "_SQL")
    assert_same(spark_rows(getattr(chat, name)(spark, data_dir)), duck_rows(duck_views(data_dir), sql))


def test_gold_check_counts_missing_metrics_as_failures(spark):
    actual = spark.createDataFrame(
        [("r2", "s1", "q1", "similarity", 0.5), ("r2", "s1", "q1", "validity", None),
         ("r2", "s2", "q2", "similarity", 0.9)],
        "run_id string, sample_id string, query string, metric string, value double")
    gold = spark.createDataFrame([("q1", "similarity", 0.6), ("q1", "validity", 1.0), ("q2", "similarity", 0.1)],
                                 "query string, metric string, value double")
    got = {(r.sample_id, r.metric): r.passed for r in answers.gold_check(actual, gold, ["query"]).collect()}
    assert got == {("s1", "similarity"): True, ("s1", "validity"): False, ("s2", "similarity"): False}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_check_of_delivered_values(spark, request, folder):
    path = request.getfixturevalue(folder)
    names = {"validity": "sql_validity", "accuracy": "sql_accuracy", "similarity": "semantic_similarity"}
    found = {(r.run_id, r.sample_id): r for r in chat.answer_evaluation(spark, path).where("sample_id is not null").collect()}
    gold, expected = spark.read.parquet(f"{path}/eval_gold.parquet").collect(), {}
    for (run, sample), scores in found.items():
        for g in gold:
            if g.sample_id == sample and g.expected_value is not None:
                name = {v: k for k, v in names.items()}.get(g.metric, g.metric)
                value = scores.asDict().get(name)
                checks = expected.setdefault((run, name), [])
                checks.append(value is not None and abs(value - g.expected_value) <= 0.2)
    rows = {(r.run_id, r.metric): (r.checks, r.passed) for r in chat.gold_check(spark, path).collect()}
    assert rows == {key: (len(checks), sum(checks)) for key, checks in expected.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_stored_notebook_is_audited(spark, request, folder):
    path = request.getfixturevalue(folder)
    stored = spark.read.parquet(f"{path}/notebooks.parquet")
    audit = chat.notebook_audit(spark, path).collect()
    assert {r.path for r in audit} == {r.path for r in stored.collect()}


LINES = [' {"answer":"a","sql":null} \n', '{"answer":1,"sql":""}', '{}', '{"answer":{"x":1},"more":[1]}',
         "", None, '"text"', '[{"answer":"a"}]', '{"answer":"a"', '{"answer":"a"} x', '{"answer":"a"}]', '{"answer":"a"}}',
         '{"answer":"a"}{"answer":"b"}', '{"answer":"a"},{"answer":"b"}', '{"answer":"a"}] {"answer":"b"}', "{'answer':'a'}",
         '{"answer":NaN}', '{"answer":"a",}', '```json\n{"answer":"a"}\n```']


def test_log_lines_are_sound_or_skipped(spark):
    log = spark.createDataFrame(list(enumerate(LINES)), "n int, line string")
    found = answers.recent_records(log, "line", ["n"], "answer string, sql string")
    assert [(r.n, r.answer, r.sql) for r in found.collect()] == [(0, "a", None), (1, "1", ""), (2, None, None), (3, '{"x":1}', None)]
    assert [r.n for r in answers.recent_records(log, "line", [log.n.desc()], "answer string", k=2).collect()] == [3, 2]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recent_interactions(spark, request, folder):
    path = request.getfixturevalue(folder)
    kept = []
    for r in spark.read.parquet(f"{path}/answer_samples.parquet").distinct().collect():
        try:
            entry = json.loads(r.raw_response or "")
        except ValueError:
            continue
        if isinstance(entry, dict):
            kept.append(((r.run_ts, r.sample_id, r.raw_response), (r.sample_id, r.run_ts, r.model_name, r["query"],
                                                                   entry.get("answer"), entry.get("sql"))))
    kept.sort(reverse=True)
    assert [tuple(r) for r in chat.recent_interactions(spark, path).collect()] == [row for _, row in kept[:50]]


def test_queries_of_a_popular_cell_are_dealt_to_several_tasks(spark):
    visits = spark.range(3000).selectExpr("cast(id as string) query_id", "array(1D) vector", "if(id < 2900, 0, 1) cell")
    placed = spark.range(40).selectExpr("cast(id as string) chunk_id", "array(1D) vector", "cast(id % 2 as int) cell")
    chunks, queries = tx._deal(visits, placed, F.lit(2), 100)
    keys = ["cell", "part", "turn"]
    assert queries.groupBy(*keys).count().agg(F.max("count")).first()[0] < 200
    met = queries.join(chunks, keys).groupBy("query_id", "chunk_id").count()
    assert met.count() == 3000 * 20 and met.filter("count > 1").count() == 0
