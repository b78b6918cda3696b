"""Scoring logged answers of a data-chat assistant, as table jobs.

Every metric is a column expression over a table of samples, so a run of a
million answers is scored like a run of ten.  Tokens, validity and exact
match use Spark's string and array functions; only the sequence-match ratio
(Ratcliff-Obershelp, as Python's ``difflib`` computes it) runs in an
Arrow-batched pandas UDF.  Run scores are grouped averages of sample
metrics, weighted after averaging.
"""

from __future__ import annotations

import difflib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdecide.functions.columns import col
from opsdecide.functions.ranking import global_rank

# Words dropped before comparing token sets (Spanish and English function words).
STOP_WORDS = ("a", "al", "and", "con", "de", "del", "el", "en", "for", "la", "las", "los", "of", "or", "para",
              "por", "que", "the", "un", "una", "y")
# Words that make generated SQL unsafe to run, matched on word boundaries.
WRITE_KEYWORDS = ("delete", "drop", "insert", "alter", "update", "truncate", "create")
TOKEN_PATTERN = "[a-z0-9_]+"
METRIC_WEIGHTS = {"validity": 0.30, "accuracy": 0.30, "similarity": 0.25, "faithfulness": 0.15}


def strip(c: str | Column) -> Column:
    """Text without leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def normalize_sql(c: str | Column) -> Column:
    """Trimmed, lower-cased SQL with white-space runs collapsed and trailing ';' dropped; NULL -> ''."""
    s = F.regexp_replace(F.lower(strip(F.coalesce(col(c), F.lit("")))), r"\s+", " ")
    return F.regexp_replace(s, ";+$", "")


def sql_is_read_only(c: str | Column) -> Column:
    """Starts with select or with, and holds no write keyword."""
    s = normalize_sql(c)
    writes = r"\b(" + "|".join(WRITE_KEYWORDS) + r")\b"
    return (s.startswith("select") | s.startswith("with")) & ~s.rlike(writes)


def sql_validity(sql: str | Column, error: str | Column) -> Column:
    """1.0 for read-only SQL without a recorded error, else 0.0."""
    has_error = F.coalesce(F.length(col(error)) > 0, F.lit(False))
    return F.when(has_error, 0.0).when(sql_is_read_only(sql), 1.0).otherwise(0.0)


def sql_accuracy(sql: str | Column, expected: str | Column) -> Column:
    """Exact match after normalisation; NULL without expected SQL."""
    e = normalize_sql(expected)
    return F.when(e != "", F.when(normalize_sql(sql) == e, 1.0).otherwise(0.0))


def tokens(c: str | Column) -> Column:
    """Distinct lower-case ASCII word runs longer than one character, minus stop words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(col(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 1) & ~F.array_contains(stop, w)))


def _blank(c: str | Column) -> Column:
    return F.coalesce(F.length(strip(c)) == 0, F.lit(True))


def faithfulness(answer: str | Column, evidence: str | Column) -> Column:
    """Share of the answer's tokens found in the evidence (NULL without usable evidence)."""
    ev, an = tokens(evidence), tokens(answer)
    share = F.size(F.array_intersect(an, ev)) / F.size(an)
    return (F.when(_blank(evidence) | (F.size(ev) == 0), F.lit(None).cast("double"))
            .when(_blank(answer) | (F.size(an) == 0), 0.0)
            .otherwise(share.cast("double")))


def jaccard(a: str | Column, b: str | Column) -> Column:
    ta, tb = tokens(a), tokens(b)
    inter = F.size(F.array_intersect(ta, tb))
    union = F.size(F.array_union(ta, tb))
    return F.when((F.size(ta) == 0) | (F.size(tb) == 0), 0.0).otherwise(inter / union)


@F.pandas_udf(T.DoubleType())
def sequence_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """difflib's ratio 2M/T of two texts (both already prepared by the caller)."""
    return pd.Series([difflib.SequenceMatcher(a=x, b=y).ratio() for x, y in zip(a, b)], dtype="float64")


def similarity(answer: str | Column, expected: str | Column) -> Column:
    """0.5 · sequence ratio + 0.5 · token Jaccard, clipped to [0, 1]."""
    a = F.lower(strip(answer))
    e = F.lower(strip(expected))
    score = 0.5 * sequence_ratio(F.coalesce(a, F.lit("")), F.coalesce(e, F.lit(""))) + 0.5 * jaccard(answer, expected)
    return (F.when(_blank(expected), F.lit(None).cast("double"))
            .when(_blank(answer), 0.0)
            .otherwise(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))))


def weighted_score(metrics: Mapping[str, Column], weights: Mapping[str, float] = METRIC_WEIGHTS) -> Column:
    """Σ w·m / Σ w over the metrics that are not NULL; NULL if all are."""
    num = sum(F.coalesce(m * F.lit(weights[k]), F.lit(0.0)) for k, m in metrics.items())
    den = sum(F.when(m.isNotNull(), F.lit(weights[k])).otherwise(0.0) for k, m in metrics.items())
    return F.when(den > 0, num / den)


def audit_sql_text(samples: DataFrame) -> DataFrame:
    return samples.select("sample_id", "run_id",
                          sql_validity("response_sql", "sql_error").alias("validity"),
                          sql_accuracy("response_sql", "expected_sql").alias("accuracy"))


def score_samples(samples: DataFrame) -> DataFrame:
    """Per sample: the four metrics and their weighted score."""
    m = {"validity": sql_validity("response_sql", "sql_error"),
         "accuracy": sql_accuracy("response_sql", "expected_sql"),
         "similarity": similarity("response_text", "expected_text"),
         "faithfulness": faithfulness("response_text", "evidence_text")}
    scored = samples.select("run_id", "sample_id", *[v.alias(k) for k, v in m.items()])
    return scored.withColumn("score", weighted_score({k: F.col(k) for k in m}))


def score_runs(sample_scores: DataFrame) -> DataFrame:
    """Per run: each metric averaged over samples, then weighted (not the mean of sample scores)."""
    runs = sample_scores.groupBy("run_id").agg(*[F.avg(k).alias(k) for k in METRIC_WEIGHTS])
    return runs.select("run_id", F.lit(None).cast("string").alias("sample_id"), *METRIC_WEIGHTS,
                       weighted_score({k: F.col(k) for k in METRIC_WEIGHTS}).alias("score"))


def answer_evaluation(samples: DataFrame) -> DataFrame:
    """Sample rows and run rows (sample_id NULL) in one table."""
    s = score_samples(samples)
    return s.unionByName(score_runs(s))


def leaderboard(run_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs ranked by score (NULL last), later run first on ties, with a macro-average row."""
    meta = runs.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"), F.max("model_name").alias("model_name"))
    board = run_scores.select("run_id", "score").join(meta, "run_id", "left")
    ranked = global_rank(board.withColumn("_null", F.col("score").isNull().cast("int"))
                         .withColumn("_ts", F.unix_micros(F.col("run_ts").cast("timestamp"))),
                         [], [("_null", True), ("score", False), ("_ts", False), ("run_id", True)])
    out = ranked.select(F.col("rank").cast("int").alias("rank"), "run_id", "model_name", "run_ts", "score")
    macro = board.agg(F.avg("score").alias("score")).select(
        F.lit(None).cast("int").alias("rank"), F.lit("macro_average").alias("run_id"),
        F.lit(None).cast("string").alias("model_name"), F.lit(None).cast(board.schema["run_ts"].dataType).alias("run_ts"),
        "score")
    return out.unionByName(macro)


def recent_runs(samples: DataFrame, k: int = 10) -> DataFrame:
    """The k newest runs with their distinct sample counts."""
    return (samples.filter(F.col("run_id").isNotNull() & F.col("run_ts").isNotNull())
            .groupBy("run_id").agg(F.max("run_ts").alias("run_ts"), F.max("model_name").alias("model_name"),
                                   F.count_distinct("sample_id").alias("samples"))
            .orderBy(F.desc("run_ts"), F.desc("run_id")).limit(k))


ANSWER_SCHEMA = "answer string, sql string, _corrupt string"
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _parse_object(text: Column) -> Column:
    return F.from_json(text, ANSWER_SCHEMA, JSON_OPTIONS)


def parse_responses(samples: DataFrame, raw: str = "raw_response") -> DataFrame:
    """Answer text and SQL from raw model outputs; unsafe SQL is dropped.

    A leading code fence (with or without ``json``) and a trailing one are
    stripped; the rest is read as a JSON object, else the span from the first
    ``{`` to the last ``}``; else the output counts as unparsed and its
    trimmed text is the answer.
    """
    text = strip(raw)
    cleaned = F.when(text.startswith("```"),
                     F.regexp_replace(F.regexp_replace(text, r"^```(?:json)?\s*", ""), r"\s*```$", "")
                     ).otherwise(text)
    first = F.instr(cleaned, "{")
    last = F.length(cleaned) - F.locate("}", F.reverse(cleaned)) + 1
    span = F.when((first > 0) & (F.locate("}", F.reverse(cleaned)) > 0) & (last >= first),
                  F.expr("substring(_cleaned, instr(_cleaned, '{'), "
                         "length(_cleaned) - locate('}', reverse(_cleaned)) + 2 - instr(_cleaned, '{'))"))
    step = samples.withColumn("_cleaned", cleaned)
    whole = _parse_object(F.col("_cleaned"))
    inner = _parse_object(span)
    ok_whole = F.col("_cleaned").startswith("{") & whole.isNotNull() & whole["_corrupt"].isNull()
    ok_inner = span.isNotNull() & inner.isNotNull() & inner["_corrupt"].isNull()
    step = (step.withColumn("_w", F.when(ok_whole, whole))
            .withColumn("_i", F.when(~ok_whole & ok_inner, inner))
            .withColumn("_obj", F.coalesce("_w", "_i")))
    parsed = F.col("_obj").isNotNull()
    sql = F.col("_obj.sql")
    return step.select(
        "sample_id", parsed.alias("parsed"),
        F.when(parsed, F.coalesce(F.col("_obj.answer"), F.lit(""))).otherwise(text).alias("answer"),
        F.when(parsed & sql_is_read_only(sql), sql).alias("sql"),
        F.when(F.coalesce(F.length(col(raw)), F.lit(0)) == 0, 0)
        .otherwise(F.greatest(F.lit(1), F.floor(F.length(col(raw)) / 4))).cast("int").alias("tokens"))


def logged_object(line: Column, fields: str) -> Column:
    """The JSON object that a log line consists of, NULL if it is anything else or holds anything more.

    A parser stops at the end of the first value.  Text after it goes unseen inside an array only if it starts with
    ``]``, inside an object only if it starts with ``}``: a line that is one whole element of both is sound.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_corrupt"}
    inside = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), f"line struct<{fields}>, _corrupt string", strict)
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.when(strip(line).startswith("{") & alone & inside["_corrupt"].isNull(), inside["line"])


def recent_records(log: DataFrame, line: str, order: Sequence[Column], fields: str, k: int = 50) -> DataFrame:
    """The first ``k`` rows in ``order`` whose ``line`` is one JSON object, with its ``fields`` as columns.

    Broken lines are skipped before counting.  Only k rows per partition leave it.
    """
    read = log.withColumn("_object", logged_object(F.col(line), fields)).filter(F.col("_object").isNotNull())
    return read.orderBy(*order).limit(k).select(*log.columns, "_object.*")


def gold_check(actual: DataFrame, expected: DataFrame, keys: list[str], tol: float = 0.2) -> DataFrame:
    """Per actual sample and metric, pass if within ``tol`` of the gold value for the same keys.

    ``actual`` is long (run_id, sample_id, *keys, metric, value); ``expected``
    is long (*keys, metric, value).  Metrics without a gold value are not
    checked; a gold metric the sample lacks (NULL) fails.
    """
    gold = expected.filter(F.col("value").isNotNull()).withColumnRenamed("value", "expected")
    runs = actual.select("run_id", "sample_id", *keys).distinct()
    checks = (runs.join(gold, keys, "inner")
              .join(actual.select("run_id", "sample_id", "metric", F.col("value").alias("actual")),
                    ["run_id", "sample_id", "metric"], "left"))
    return checks.withColumn("passed", F.coalesce(F.abs(F.col("actual") - F.col("expected")) <= tol,
                                                  F.lit(False)))


def long_metrics(scores: DataFrame, keep: list[str]) -> DataFrame:
    """Sample scores as (keep..., metric, value) rows, one per metric."""
    return scores.select(*keep, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                    for m in METRIC_WEIGHTS])).alias("m")).select(*keep, "m.*")


def chat_to_samples(turns: DataFrame) -> DataFrame:
    """One evaluation sample per question of a chat: (sample_id, conv_id, query, response_text, expected_text, evidence_text).

    A question is a turn of the user.  Its answer is the assistant's first later turn before the next question;
    without one, ``response_text`` is NULL.  Repeated rows count once, with the smallest text.  Chats carry no
    reference answer or evidence, so the question stands in for both.
    """
    asks, answers = F.col("role") == "user", F.col("role") == "assistant"
    per_turn = (turns.filter(F.col("turn").isNotNull() & (asks | answers)).groupBy("conv_id", "turn").agg(
        F.max(asks).alias("asks"), F.min(F.when(asks, F.col("text"))).alias("question"),
        F.min(F.when(answers, F.col("text"))).alias("answer")))
    number = F.sum(F.col("asks").cast("int")).over(Window.partitionBy("conv_id").orderBy("turn"))
    query = F.coalesce("question", F.lit(""))
    return (per_turn.withColumn("n", number).filter("n > 0").groupBy("conv_id", "n").agg(
        F.max("question").alias("question"),
        F.min_by("answer", F.when(~F.col("asks"), F.col("turn"))).alias("response_text"))
        .select(F.concat(F.col("conv_id").cast("string"), F.lit("_turn_"), F.col("n").cast("string")).alias("sample_id"),
                "conv_id", query.alias("query"), "response_text", query.alias("expected_text"),
                query.alias("evidence_text")))
