"""Weighted rendezvous sharding by record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose weighted draw for ``key`` is best.

    A draw depends on key, shard and weight alone: another shard takes rows only into itself, and a
    removed one gives up only its own.  Shards of weight 0 take nothing.  A NULL key is a key of its own.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            uniform = (bits.cast("double") + 0.5) / float(2**53)
            draws.append(F.struct((-F.log(uniform) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
                  slices: int = SLICES) -> DataFrame:
    """Shard and slot of every row: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8; ``grown_shard`` the shard after one more of the mean weight
    joins.  Slots count from 0 without gaps: rows are numbered inside ``slices`` hash slices of each shard
    and moved on by the sizes of the slices before, so no task holds a whole shard.  A NULL text counts as
    empty (size 8, checksum 0).  Repeated ids share a shard and take a slot each.  Other columns are ignored.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(key.alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
                       rendezvous_shard(key, weights).alias("shard"), rendezvous_shard(key, grown).alias("grown_shard"),
                       F.pmod(F.xxhash64(key), F.lit(slices)).alias("slice"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
               .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(offsets, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard"))
