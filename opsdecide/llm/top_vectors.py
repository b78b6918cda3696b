"""Exact nearest vectors by inner product, with vectors in columns and candidates dropped dimension by dimension."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.llm.ordered import stretches
from opsdecide.session import materialize

SPAN = 16_384      # candidates that pass a block of queries in one task
QUERIES = 16_384   # queries in a block, which its tasks hold in memory
STEP = 8           # dimensions added before candidates are dropped
EXACT = 2.0**53    # whole numbers up to here are exact as doubles
LONGS = (-2**63, 2**63 - 1)


def _masses(columns: np.ndarray) -> np.ndarray:
    """Length of what is left of every vector before each block of dimensions, and 0 after the last."""
    squares = np.add.reduceat(np.square(columns), np.arange(0, len(columns), STEP), axis=0)
    left = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
    return np.vstack([left, np.zeros((1, columns.shape[1]))])


class Tile:
    """Vectors of whole numbers in vertical layout: one row per dimension, those of most mass first."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.columns = np.ascontiguousarray(vectors[:, self.order].T)
        self.rest = _masses(self.columns)

    def reach(self, query: np.ndarray, alive: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of the candidates ``alive`` that may be among the ``k`` best with ``least`` or more, and their scores.

        What the dimensions to come can add to a score or take from it is at most the product of the remaining
        masses.  A candidate goes once its best possible score is below ``least`` or below what ``k`` others reach.
        """
        query = query[self.order]
        rest = _masses(query[:, None])[:, 0]
        total = np.zeros(len(alive))
        for step, at in enumerate(range(0, len(query), STEP), 1):
            block = self.columns[at:at + STEP]
            total = total + query[at:at + STEP] @ (block if len(alive) == block.shape[1] else block[:, alive])
            change = rest[step] * self.rest[step][alive] * (1 + 1e-9)
            if len(alive) > k:
                least = max(least, np.partition(total - change, -k)[-k])
            keep = total + change >= least
            alive, total = alive[keep], total[keep]
        return alive, total


def _whole_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers of any size, held to the range of a long."""
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(vectors) @ whole(query), *LONGS)


class Leaders:
    """The best candidates so far of every query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = [(ids[:0], np.empty(0, np.int64))] * len(ids)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        tile = Tile(vectors)
        longest = tile.rest[0].max()
        for at, (own, query) in enumerate(zip(self.ids, self.vectors)):
            known, scores = self.best[at]
            others = np.flatnonzero(ids != own)
            if np.linalg.norm(query) * longest < EXACT:
                least = scores[-1] if len(scores) == self.k else -np.inf
                others, found = tile.reach(query, others, self.k, least)
            else:
                found = _whole_products(query, vectors[others])
            known = np.concatenate([known, ids[others]])
            scores = np.concatenate([scores, found.astype(np.int64)])
            # ~score turns the order round without leaving the range of a long
            order = np.lexsort((np.unique(known, return_inverse=True)[1], ~scores))[:self.k]
            self.best[at] = known[order], scores[order]

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        owners = np.repeat(self.ids, [len(ids) for ids, _ in self.best])
        ids, scores = (np.concatenate(c) for c in zip(*self.best))
        return pa.record_batch([pa.array(c, field.type) for c, field in zip((owners, ids, scores), schema)], schema=schema)


def _numbers(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (batch.column("vec_id").to_numpy(zero_copy_only=False),
            np.floor(values * scale).reshape(batch.num_rows, -1))


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding", span: int = SPAN) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query the ``k`` rows with the highest inner product.

    Components count as ``floor(scale * x)``.  Queries are the rows where ``is_query`` holds; candidates are all
    rows with another id.  Ties go to the smaller id.  Fewer candidates than ``k`` give fewer rows.

    Queries are dealt into blocks and all rows into spans of about ``span``.  Every span passes every block once, as
    a stream: a task holds the queries, their leaders and one batch of candidates, and what leads so far bounds
    the candidates to come.  It returns ``k`` rows per query at most.

    NULL and empty vectors, and those with NULL, infinite or undefined components, take no part, nor do rows
    without an id; vectors of different lengths are not compared.  A candidate delivered twice counts twice.
    Queries that repeat an id are one query, with the least of their vectors.  Scores beyond the range of a long
    count as its end.  Other columns are ignored; an empty table gives no rows.
    """
    spark, vector = vectors.sparkSession, F.col(vector_col)
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(vector) > 0)
    rows = materialize(vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"), is_query.alias("asks"))
                       .where(sound & F.col("vec_id").isNotNull()), "vectors")
    queries = materialize(rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    spans, blocks = (max(1, -(-table.count() // size)) for table, size in ((rows, span), (queries, QUERIES)))

    def dealt(table, asks, own, own_count, other, other_count):
        return table.select(
            F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other),
            F.lit(asks).alias("asks"), "vec_id", "vector")

    keys = ["width", "block", "span"]
    both = dealt(queries, True, "block", blocks, "span", spans).unionByName(
        dealt(rows, False, "span", spans, "block", blocks))
    # A given number of partitions is kept, however few bytes they hold: comparing them is the work.
    parted = both.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    kind = rows.schema["vec_id"].dataType.simpleString()

    def compare(batches):
        key, asking, leaders = None, [], None
        for (*now, asks), batch in stretches(batches, *keys, "asks"):
            if now != key:
                if leaders:
                    yield leaders.rows(schema)
                key, asking, leaders = now, [], None
            if asks:
                asking.append(_numbers(batch, scale))
            elif asking:
                leaders = leaders or Leaders(*(np.concatenate(c) for c in zip(*asking)), k)
                leaders.see(*_numbers(batch, scale))
        if leaders:
            yield leaders.rows(schema)

    id_type = pa.string() if kind == "string" else pa.from_numpy_dtype(np.dtype({"bigint": "i8", "int": "i4"}[kind]))
    schema = pa.schema([("query_id", id_type), ("vec_id", id_type), ("score", pa.int64())])
    best = (parted.sortWithinPartitions(*keys, F.desc("asks"))
            .mapInArrow(compare, f"query_id {kind}, vec_id {kind}, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
