"""From raw documents to token ids in five stages.

Each stage reads what the one before wrote and returns a DataFrame; all but the last return the columns of
``documents``.  Where copies are dropped, rows are told apart by id and text, and rows that repeat both, as
repeated deliveries do, are one.  The mix takes all rows that share an id equally often.  ``run`` applies the
stages to the table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.llm import bpe, exact_copies, jobs, mixing, ngram_join, quality
from opsdecide.session import materialize
from opsdecide.sources.raw import read_table


def _told_apart(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for every id and text, with a ``row_key`` in order of id, missing ids last."""
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                                F.xxhash64("text").alias("text_key")))
    again = materialize(keyed.groupBy(F.col("row_key").alias("again")).count().where("count > 1").select("again"),
                        "repeated-rows")
    repeated = F.col("row_key") == F.col("again")
    firsts = (keyed.join(again, repeated, "left_semi").groupBy("row_key")
              .agg(F.min(F.struct(*docs.columns)).alias("first")).select("first.*", "row_key"))
    return keyed.join(again, repeated, "left_anti").union(firsts)


def _without(rows: DataFrame, groups: DataFrame, leads) -> DataFrame:
    """``rows`` that lead their group."""
    gone = groups.where(~leads).select(F.col("doc_id").alias("gone"))
    return rows.join(gone, F.col("row_key") == F.col("gone"), "left_anti").drop("row_key")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality.quality_score(quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text", "lang", "source") >= jobs.GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every text."""
    rows = _told_apart(docs)
    return _without(rows, exact_copies.exact_copies(rows, id_col="row_key"), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares 80% of its five-word shingles."""
    rows = _told_apart(docs)
    groups = ngram_join.ngram_jaccard_groups(rows, id_col="row_key")
    return _without(rows, groups, F.col("doc_id") == F.col("component_id"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the source mix takes it, to the nearest whole text."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS).groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max(F.when(F.col("size") > 0, times)).alias("times")).where("times > 0")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id")))
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "times")).alias("taken_time"))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = docs.select("doc_id", "source", "lang", "text", bpe.round_trip(jobs.vocabulary())("text").alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", "coded.ids", F.size("coded.ids").alias("n_tokens"), same.alias("intact"))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
