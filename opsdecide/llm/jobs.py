"""The operators applied to the tables of a data folder: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsdecide.llm import (
    bpe,
    embeddings,
    exact_copies,
    infill,
    language,
    mixing,
    ngram_join,
    quality,
    repeats,
    secrets,
    sharding,
    top_vectors,
)
from opsdecide.sources.raw import read_table

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
GOOD = 0.5


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The 50k byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return ngram_join.ngram_jaccard_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.quality_score(quality.fit_quality(docs, read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", score("text", "lang", "source").alias("quality_score"))
            .withColumn("kept", F.col("quality_score") >= GOOD))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify_languages(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to others."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _is_kind(kind, span):
    return span["kind"] == kind


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, places, and how many look live or copied from an example."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def number(test):
        return F.size(F.filter("spans", test)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id", *[number(partial(_is_kind, kind)).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"), number(lambda s: ~s["live"]).alias("n_example"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeats.repeated_passages(read_table(spark, data_dir, "documents"))


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every text, white space aside."""
    return exact_copies.exact_copies(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more is added."""
    return sharding.shard_records(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    ranks = vocabulary()
    ids = read_table(spark, data_dir, "documents").select("doc_id", bpe.encoder(ranks)("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for infilling, and the text made from it again, as digests."""
    found = infill.infill_texts(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restorer()("output", "form"), 256).alias("restored_sha256"))


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best of all embeddings for every hundredth one."""
    return top_vectors.top_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
