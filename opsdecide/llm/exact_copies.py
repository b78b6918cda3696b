"""Exact duplicates by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsdecide.session import materialize

RUNS = 4096
FAN_IN = 16


def normalised(text: Column) -> Column:
    """Every run of white space as one space; only runs that change are replaced.  NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS,
                 fan_in: int = FAN_IN) -> DataFrame:
    """For every row: the smallest id among equal texts, the group's size and the text's SHA-256.

    Rows fall into ``runs`` runs by a hash of their id.  Each run keeps one
    entry per digest and length with its smallest id and row count; level by
    level ``fan_in`` runs merge into one until a single, still partitioned run
    is left.  The survivors then travel down the same tree, so a text with a
    billion copies never meets in one task: a key has at most ``fan_in``
    children per level, and a leaf the copies of one run.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  NULL texts count as empty; empty texts
    are copies of each other.  Rows that repeat an id and its text are all kept or all dropped.  A NULL id
    is kept only where its group has no other.  Other columns are ignored; an empty table gives no rows.
    """
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("digest"), F.length(text).alias("chars"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).alias("run"))
    rows = materialize(rows, "digests")
    keys = ["run", "digest", "chars"]
    levels = [rows.groupBy(keys).agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    left = runs
    while left > 1:
        left = -(-left // fan_in)
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in))
        levels.append(merged.groupBy(keys).agg(F.min("keep_id").alias("keep_id"),
                                               F.sum("group_size").alias("group_size")))
    survivors = levels.pop()
    while levels:
        children = levels.pop().select(F.col("run").alias("child"), "digest", "chars",
                                       F.floor(F.col("run") / fan_in).alias("run"))
        survivors = children.join(survivors, keys).drop("run").withColumnRenamed("child", "run")
    return rows.join(survivors, keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
