"""Runnable jobs over the logged question/answer samples of the data-chat assistant.

Exact repeated log rows are counted once.  Sample metrics, run scores, the
run leaderboard, parsing of raw model outputs, browsing of recent runs, and
the retrieval corpus (chunked evidence texts and the nearest chunks to each
logged question) all start from that de-duplicated table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.operators import answers, notebooks
from opsdecide.operators import text as tx
from opsdecide.session import shared_dir
from opsdecide.sources.raw import Tables, read_table


# Names under which gold values are delivered.
GOLD_METRICS = {"sql_validity": "validity", "sql_accuracy": "accuracy", "semantic_similarity": "similarity"}


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("answer_samples").distinct()


def answer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample metrics and weighted score, plus one row per run (sample_id NULL), as written."""
    paths = publish_answer_evaluation(spark, data_dir, shared_dir(spark, "answer-evaluation"))
    return spark.read.parquet(paths["sample_scores"]).unionByName(spark.read.parquet(paths["run_scores"]))


def publish_answer_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the sample scores, then the run scores computed from the written samples."""
    paths = {name: os.path.join(out_dir, name) for name in ("sample_scores", "run_scores")}
    answers.score_samples(_samples(spark, data_dir)).write.mode("overwrite").parquet(paths["sample_scores"])
    answers.score_runs(spark.read.parquet(paths["sample_scores"])).write.mode("overwrite").parquet(
        paths["run_scores"])
    return paths


def audit_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-only validity and exact-match accuracy of every logged generated SQL."""
    return answers.audit_sql_text(_samples(spark, data_dir))


def answer_faithfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each answer's content tokens found in its evidence text."""
    s = _samples(spark, data_dir)
    return s.select("sample_id", "run_id",
                    answers.faithfulness("response_text", "evidence_text").alias("faithfulness"))


def answer_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half token Jaccard, half sequence-match ratio of each answer against its expected text."""
    s = _samples(spark, data_dir)
    return s.select("sample_id", "run_id",
                    answers.similarity("response_text", "expected_text").alias("similarity"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by overall score, newest first on ties, with the macro average."""
    s = _samples(spark, data_dir)
    runs = answers.score_runs(answers.score_samples(s))
    return answers.leaderboard(runs, s)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer and safe SQL extracted from each raw model output, with a token estimate."""
    return answers.parse_responses(_samples(spark, data_dir))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest evaluation runs with their sample counts."""
    return answers.recent_runs(_samples(spark, data_dir))


def recent_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 50 sound entries of the assistant's JSON log, SQL as logged."""
    order = [F.desc("run_ts"), F.desc("sample_id"), F.desc("raw_response")]
    found = answers.recent_records(_samples(spark, data_dir), "raw_response", order, "answer string, sql string")
    return found.select("sample_id", "run_ts", "model_name", "query", "answer", "sql")


def _evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _samples(spark, data_dir).filter(F.length(answers.strip("evidence_text")) > 0)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence texts split into chunks of at most 900 characters overlapping by up to 120."""
    chunks = tx.chunk_documents(_evidence(spark, data_dir), "sample_id", "evidence_text", "run_id")
    return chunks.select("source", "doc_id", F.col("chunk_index").cast("int").alias("chunk_index"), "chunk",
                         "n_chars")


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct logged question, the five nearest evidence chunks as context.

    Questions and chunks are embedded as normalised hashed token counts;
    nearness is exact Euclidean distance between those vectors.
    """
    chunks = tx.chunk_documents(_evidence(spark, data_dir), "sample_id", "evidence_text", "run_id")
    chunks = tx.hashed_vectors(chunks.withColumn("_tok", answers.tokens("chunk")), "_tok")
    qs = (_samples(spark, data_dir).select("query").distinct()
          .withColumn("query_id", F.substring(F.sha2(F.col("query"), 256), 1, 16)))
    qs = tx.hashed_vectors(qs.withColumn("_tok", answers.tokens("query")), "_tok")
    return tx.retrieve_context(qs, chunks, k=5)


def gold_check(spark: SparkSession, data_dir: str, tol: float = 0.2) -> DataFrame:
    """Per run and metric: checks against the gold values of its samples, those within ``tol``, and the pass rate."""
    s = _samples(spark, data_dir)
    scored = answers.score_samples(s).join(s.select("sample_id", "run_id"), ["sample_id", "run_id"])
    gold = read_table(spark, data_dir, "eval_gold").select(
        "sample_id", F.col("metric").alias("gold_metric"), F.col("expected_value").alias("value"))
    names = F.create_map(*[F.lit(x) for pair in GOLD_METRICS.items() for x in pair])
    gold = gold.withColumn("metric", F.coalesce(names[F.col("gold_metric")], "gold_metric")).drop("gold_metric")
    actual = answers.long_metrics(scored, ["run_id", "sample_id"])
    checks = answers.gold_check(actual, gold, ["sample_id"], tol)
    return (checks.groupBy("run_id", "metric")
            .agg(F.count(F.lit(1)).alias("checks"), F.count_if("passed").alias("passed"))
            .withColumn("pass_rate", F.col("passed") / F.col("checks")))


def notebook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored analysis notebook, audited; texts that are no notebooks are reported as such."""
    books = read_table(spark, data_dir, "notebooks").select("path", F.col("content").alias("text"))
    return notebooks.notebook_audit(notebooks.notebook_cells(books))


def chat_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged chats as evaluation samples, one per question."""
    return answers.chat_to_samples(Tables(spark, data_dir).read("conversations"))
