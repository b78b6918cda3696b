"""Passages that repeat across documents, from a sparse suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.llm.hashing import shingle_hashes, text_slices
from opsdecide.session import materialize


def _suffixes(words: np.ndarray, least: int, prefix: int) -> np.ndarray:
    """Hashed prefixes of the suffixes kept: in every run of ``least`` words, the one with the smallest hash."""
    if len(words) < least:
        return words[:0]
    prefixes = shingle_hashes(words, prefix)
    runs = np.lib.stride_tricks.sliding_window_view(prefixes, least - prefix + 1)
    return np.unique(runs.min(axis=1))


def _passages(words: np.ndarray, shared: np.ndarray, least: int, prefix: int) -> np.ndarray:
    """Starts of the ``least``-word runs around a shared suffix, to its left and right."""
    at = np.flatnonzero(np.isin(shingle_hashes(words, prefix), shared))
    change = np.zeros(len(words) + 2, np.int64)
    np.add.at(change, np.maximum(at - (least - prefix), 0), 1)
    np.add.at(change, np.minimum(at, len(words) - least) + 1, -1)
    return np.flatnonzero(np.cumsum(change) > 0)


def _long_lists(arrays):
    values = np.concatenate(arrays).astype(np.int64, copy=False) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), pa.array(values))


def repeated_passages(docs: DataFrame, least: int = 50, prefix: int = 20, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Maximal runs of words that also stand in another document, of ``least`` words or more.

    Returns ``doc_id, first_word, end_word`` (exclusive) and ``other_id``, a document that shares ``least`` words
    or more of the run.  Runs that touch or overlap are one, with a row per document named: every passage links
    all texts that hold it, through the one with the smallest key.

    Only suffixes at minimisers are sorted, by their first ``prefix`` words: any repeated passage holds at
    least one, the same in both documents.  Neighbours with equal prefixes are extended to both sides, by
    comparing each ``least``-word run around them.  Equal texts are searched once; each copy has the runs found
    and a row for the whole text, which names another copy.

    NULL texts and those under ``least`` words have no runs; a passage repeated only inside one document is
    left out.  Other columns are ignored; an empty table gives no rows.
    """
    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))

    def suffixes(batches):
        for batch in batches:
            sizes, kept = [], []
            for _, words in text_slices(batch.column("text")):
                for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
                    sizes.append(end - begin)
                    kept.append(_suffixes(words.hash[begin:end], least, prefix).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int32()),
                                   _long_lists(kept)], ["doc_id", "text_key", "words", "suffixes"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    index = materialize(rows.mapInArrow(suffixes, f"doc_id {kind}, text_key long, words int, suffixes array<long>")
                        .where(F.col("words") >= least), "suffixes")
    texts = materialize(index.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("copies"),
        F.first("words").alias("words"), F.first("suffixes").alias("suffixes")), "texts")

    sorted_ = texts.select("text_key", F.explode("suffixes").alias("suffix"))
    shared = (sorted_.groupBy("suffix").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"))
              .where("a <> b").select("suffix"))
    anchors = sorted_.join(shared, "suffix").groupBy("text_key").agg(F.collect_list("suffix").alias("shared"))
    anchors = anchors.join(texts.select("text_key", "first_id"), "text_key").withColumnRenamed("text_key", "key")

    def extend(batches):
        for batch in batches:
            starts, hashes, keys = [], [], batch.column("shared")
            for at, words in text_slices(batch.column("text")):
                for row, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:]), at):
                    own = words.hash[begin:end]
                    found = _passages(own, keys[row].values.to_numpy().view(np.uint64), least, prefix)
                    starts.append(found)
                    hashes.append(shingle_hashes(own, least)[found].view(np.int64))
            yield pa.record_batch([batch.column("text_key"), _long_lists(starts), _long_lists(hashes)],
                                  ["text_key", "starts", "runs"])

    around = (rows.join(anchors, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select("text_key", "text", "shared").mapInArrow(extend, "text_key long, starts array<long>, runs array<long>"))
    runs = materialize(around.select("text_key", F.explode(F.arrays_zip("starts", "runs")).alias("r"))
                       .select("text_key", F.col("r.starts").cast("int").alias("start"), F.col("r.runs").alias("run")),
                       "passages")
    twice = runs.groupBy("run").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a <> b")
    order = Window.partitionBy("text_key").orderBy("start")
    hits = runs.join(twice, "run").select("text_key", "start", F.when(F.col("a") == F.col("text_key"), F.col("b"))
                                          .otherwise(F.col("a")).alias("other"))
    opens = F.coalesce(F.col("start") - F.lag("start").over(order) > least, F.lit(True))
    spans = (hits.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(order))
             .groupBy("text_key", "span").agg(F.min("start").alias("first_word"),
                                              (F.max("start") + least).alias("end_word"),
                                              F.collect_set("other").alias("others"))
             .select("text_key", "first_word", "end_word", F.explode("others").alias("other"))
             .join(texts.select(F.col("text_key").alias("other"), F.col("first_id").alias("other_id")), "other")
             .select("text_key", "first_word", "end_word", "other_id", F.col("other_id").alias("other_last")))
    whole = texts.where("copies > 1")
    spans = spans.union(whole.select("text_key", F.lit(0), "words", "first_id", "last_id"))
    return index.select("doc_id", "text_key").join(spans, "text_key").select(
        "doc_id", "first_word", "end_word",
        F.when(F.col("other_id").eqNullSafe(F.col("doc_id")), F.col("other_last")).otherwise(F.col("other_id"))
        .alias("other_id"))
