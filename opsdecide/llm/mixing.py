"""Mixing sources to target weights by highest quotients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def apportion(table: DataFrame, groups: Sequence[str], key: str, votes: str, seats: str, out: str) -> DataFrame:
    """Share ``seats`` among the rows of each group by the highest quotients ``votes / (2 won + 1)``.

    Seats that every row is sure of follow from a divisor slightly too large; only the remainder, at most
    a few seats per row, is ranked one by one.  Ties go to the smaller key, NULL last.
    """
    every = Window.partitionBy(*groups)
    t = table.withColumns({"_v": F.sum(votes).over(every), "_k": F.count("*").over(every)})
    share = F.when(F.col("_v") > 0, F.col(votes) / F.col("_v")).otherwise(F.lit(0.0))
    t = t.withColumn("_sure", F.floor(share * F.greatest(F.col(seats) - F.col("_k"), F.lit(0)) + 0.5))
    t = t.withColumns({"_left": F.col(seats) - F.sum("_sure").over(every),
                       "_most": F.floor(share * (F.col(seats) + F.col("_k") / 2) + 0.5) + 1})
    quotient = F.col(votes) / (2 * F.col("_seat") + 1)
    order = Window.partitionBy(*groups).orderBy(F.desc(quotient), F.asc_nulls_last(key), "_seat")
    won = (t.withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.greatest("_sure", "_most"))))
           .withColumn("_won", (F.row_number().over(order) <= F.col("_left")).cast("long")))
    kept = [c for c in table.columns]
    return won.groupBy(*kept, "_sure").agg(F.sum("_won").alias("_won")).select(
        *kept, (F.col("_sure") + F.col("_won")).cast("long").alias(out))


def source_targets(sources: DataFrame, weights: Sequence[float], volume: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``volume`` times all words by weight, at most ``max_repeats`` times the source's words.

    What a full source cannot take goes to the others by weight.  In order of cap per weight the full
    sources come first, so the common rate of the others follows from running sums over the sources.
    """
    everything, by_name = Window.partitionBy(), Window.partitionBy().orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = sources.withColumn("weight", F.element_at(
        cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    s = s.withColumn("cap", F.col("source_size") * float(max_repeats))
    by_cap = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("rate", (F.sum("source_size").over(everything) * float(volume)
                              - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                     / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    open_rate = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))).over(everything)
    return s.withColumn("target", F.least("cap", F.coalesce(open_rate * F.col("weight"), F.col("cap")))).select(
        *sources.columns, "target")


def mix_sources(docs: DataFrame, weights: Sequence[float], volume: float = 1.5, max_repeats: int = 2,
                block_words: int = 100, docs_per_shard: int = 10_000, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of every document: ``doc_id, size, source_size, target, taken``.

    ``weights`` go to the sources in code-point order, NULL last, and repeat.  The mix holds ``volume``
    times all words.  Blocks of ``block_words`` words are allotted to sources, then to the shards of each
    source, by highest quotients.  In a shard the documents stand in seeded order; whole passes over them
    use up its blocks, and the rest is one run of blocks from a seeded place.  A source that holds most rows
    has many shards, so no task sees more than about ``docs_per_shard`` of them.

    NULL and empty texts have size 0 and are not taken.  Repeated ids count one by one.  Other columns are
    ignored; an empty table gives no rows.  The result depends on rows and seed alone.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = source_targets(sources, weights, volume, max_repeats)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words))
    sources = apportion(sources, [], "source", "target", "blocks", "source_blocks")
    sources = materialize(sources.select(
        F.col("source").alias("name"), "source_size", "target", "source_blocks",
        F.ceil(F.col("docs") / docs_per_shard).alias("shards")), "sources")
    rows = (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
            .withColumn("shard", F.pmod("place", "shards")))
    shards = rows.groupBy("name", "shard").agg(F.sum("size").alias("shard_size"),
                                               F.first("source_blocks").alias("source_blocks"))
    shards = apportion(shards, ["name"], "shard", "shard_size", "source_blocks", "shard_blocks")
    shards = shards.select(F.col("name").alias("in_source"), F.col("shard").alias("in_shard"), "shard_size",
                           "shard_blocks")
    order = Window.partitionBy("name", "shard").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    rows = (rows.withColumn("stop", F.sum("size").over(order))
            .join(shards, F.col("name").eqNullSafe(F.col("in_source")) & (F.col("shard") == F.col("in_shard"))))
    words = F.least(F.col("shard_blocks") * block_words, F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(F.lit(0))
    rows = rows.withColumns({"passes": passes, "rest": words - passes * F.col("shard_size"),
                             "begin": F.col("stop") - F.col("size")})
    rows = rows.withColumn("first", F.when(F.col("shard_size") > 0, F.pmod(
        F.xxhash64(F.lit(seed), "name", "shard"), F.ceil(F.col("shard_size") / block_words)) * block_words)
        .otherwise(F.lit(0)))

    def overlap(shift):
        return F.greatest(F.lit(0), F.least(F.col("stop") + shift, F.col("first") + F.col("rest"))
                          - F.greatest(F.col("begin") + shift, F.col("first")))

    taken = F.col("passes") * F.col("size") + overlap(F.lit(0)) + overlap(F.col("shard_size"))
    return rows.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
