"""Chunking evidence texts and retrieving the nearest chunks for questions.

Chunking is per text and runs where the text lies: a small recursive
splitter (paragraph, then line, then word, then character boundaries) in an
Arrow-batched pandas UDF, whose chunks are exploded back into rows.

Retrieval is exact nearest neighbours by Euclidean distance.  Chunks are
grouped into cells of nearby vectors, and a query meets only the cells that
can hold one of its k nearest.  A cogrouped task computes the distances of one
cell, or a part of it, in NumPy and keeps the k best chunks per query; no pair
is ever written out, and a final top-k per query merges the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdecide.functions.ranking import top_k
from opsdecide.session import materialize

BREAKS = ("\n\n", "\n", " ")  # paragraph, line, word
QUERY_ROWS = 1_000  # queries whose distances are in memory at once


def split_text(text: str, size: int = 900, overlap: int = 120) -> list[str]:
    """Chunks of at most ``size`` characters that overlap by up to ``overlap``.

    A chunk ends after the last paragraph that fits, else after the last line or word; the next one begins
    at a word up to ``overlap`` characters before that end.  A text without breaks is cut at the limits.
    """
    chunks, begin = [], 0
    while begin < len(text):
        end = begin + size
        if end < len(text):
            ends = (text.rfind(mark, begin + overlap, end) + 1 for mark in BREAKS)
            end = next((e for e in ends if e), end)
        if chunk := text[begin:end].strip():
            chunks.append(chunk)
        if end >= len(text):
            break
        word = text.find(" ", end - overlap, end - 1)
        begin = word + 1 if word >= 0 else end - overlap
    return chunks


def _chunker(size: int, overlap: int):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def chunk(texts: pd.Series) -> pd.Series:
        return pd.Series([split_text(t, size, overlap) if isinstance(t, str) else [] for t in texts])
    return chunk


def chunk_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str,
                    size: int = 900, overlap: int = 120) -> DataFrame:
    """One row per chunk: source, id, 0-based chunk index, chunk text and its length."""
    chunked = docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("doc_id"),
                          _chunker(size, overlap)(F.col(text_col)).alias("_chunks"))
    return (chunked.select("source", "doc_id", F.posexplode("_chunks").alias("chunk_index", "chunk"))
            .withColumn("chunk_id", F.concat_ws("#", F.col("doc_id").cast("string"), F.col("chunk_index")))
            .withColumn("n_chars", F.length("chunk")))


def hashed_vectors(df: DataFrame, tokens_col: str, dim: int = 512, out: str = "vector") -> DataFrame:
    """L2-normalised hashed term-frequency vectors of a token array, as array<double>."""
    tf = HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=dim).transform(df)
    normed = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return normed.withColumn(out, vector_to_array("_unit")).drop("_tf", "_unit")


class Cells:
    """Groups of nearby vectors, each with the least and greatest value of every dimension and the least length."""

    def __init__(self, rows: list):
        self.ids = np.array([r["cell"] for r in rows])
        self.sizes = np.array([r["size"] for r in rows])
        self.low, self.high = (np.array([r[side] for r in rows], "float64") for side in ("low", "high"))
        self.length = np.array([r["length"] for r in rows])

    def bounds(self, vector: np.ndarray) -> np.ndarray:
        """A distance that no vector of a cell falls short of, for every cell.

        Two bounds, the better counts: how far the query lies outside the cell's box, and what is left of both lengths
        after the greatest inner product that the box allows.
        """
        outside = np.maximum(np.maximum(self.low - vector, vector - self.high), 0.0)
        product = np.maximum(vector, 0.0) @ self.high.T + np.minimum(vector, 0.0) @ self.low.T
        apart = vector @ vector + self.length**2 - 2 * product
        return np.sqrt(np.maximum((outside**2).sum(axis=1), apart)) * (1 - 1e-9) - 1e-9

    def first(self, vector: np.ndarray, k: int) -> np.ndarray:
        """The most promising cells that hold ``k`` vectors together."""
        order = np.argsort(self.bounds(vector), kind="stable")
        return order[:1 + np.searchsorted(np.cumsum(self.sizes[order]), k)]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy()).astype("float64")


def _place(chunks: DataFrame, cells: int) -> DataFrame:
    """Put every chunk into the cell of the nearest of ``cells`` chunks, which their hashed ids choose."""
    centres = np.array([r[0] for r in chunks.orderBy(F.xxhash64("chunk_id"), "chunk_id").limit(cells).select("vector").collect()])

    def nearest(batches):
        for batch in batches:
            v = _stacked(batch["vector"])
            yield batch.assign(cell=((centres**2).sum(axis=1) - 2 * v @ centres.T).argmin(axis=1))

    return chunks.mapInPandas(nearest, "chunk_id string, vector array<double>, cell int")


def _boxes(placed: DataFrame) -> list:
    """Size, least and greatest values and least length per cell, each task reducing its rows before they travel."""
    def box(batches):
        for batch in batches:
            for cell, rows in batch.groupby("cell"):
                v = _stacked(rows["vector"])
                yield pd.DataFrame({"cell": [cell], "size": [len(v)], "low": [v.min(axis=0)], "high": [v.max(axis=0)],
                                    "length": [np.sqrt((v**2).sum(axis=1).min())]})

    parts = placed.mapInPandas(box, "cell int, size long, low array<double>, high array<double>, length double")
    dims = parts.select("cell", "size", "length", F.posexplode(F.arrays_zip("low", "high")).alias("at", "range"))
    per_dim = dims.groupBy("cell", "at").agg(F.sum("size").alias("size"), F.min("length").alias("length"),
                                             F.min("range.low").alias("low"), F.max("range.high").alias("high"))
    return per_dim.groupBy("cell").agg(
        F.first("size").alias("size"), F.min("length").alias("length"),
        *[F.array_sort(F.collect_list(F.struct("at", side))).getField(side).alias(side)
          for side in ("low", "high")]).collect()


def _nearest_of(queries: np.ndarray, chunks: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of the ``k`` nearest chunks per query, the first of equally near ones."""
    squares = (queries * queries).sum(1)[:, None] + (chunks * chunks).sum(1)[None, :] - 2.0 * queries @ chunks.T
    d = np.sqrt(np.maximum(squares, 0.0)).round(12)
    nearest = np.argsort(d, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(d, nearest, 1)


def _deal(visits: DataFrame, placed: DataFrame, parts: Column, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Chunks and queries with the ``part`` of the cell's chunks and the ``turn`` of its queries that meet in a task."""
    turns = visits.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("turns"))
    c = (placed.join(F.broadcast(turns), "cell").withColumn("part", F.pmod(F.xxhash64("chunk_id"), parts).cast("int"))
         .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns"))
    q = (visits.join(F.broadcast(turns), "cell").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
         .withColumn("turn", F.pmod(F.xxhash64("query_id"), "turns").cast("int")).drop("turns"))
    return c, q


def _search(visits: DataFrame, placed: DataFrame, k: int, parts: Column, block_rows: int) -> DataFrame:
    """The ``k`` nearest chunks of every visited cell, whose chunks are dealt into ``parts``.

    The queries that visit a cell are dealt out too, so that a task holds about ``block_rows`` of either.
    """
    def compare(chunks: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if chunks.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "chunk_id": [], "distance": []}).astype(
                {"query_id": str, "chunk_id": str, "distance": float})
        chunks = chunks.sort_values("chunk_id")  # a stable sort by distance then keeps the smaller ids
        c, q = _stacked(chunks["vector"]), _stacked(queries["vector"])
        found = [_nearest_of(q[i:i + QUERY_ROWS], c, k) for i in range(0, len(q), QUERY_ROWS)]
        nearest, d = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"query_id": np.repeat(queries["query_id"].to_numpy(), nearest.shape[1]),
                             "chunk_id": chunks["chunk_id"].to_numpy()[nearest.reshape(-1)],
                             "distance": d.reshape(-1)})

    keys = ["cell", "part", "turn"]
    c, q = _deal(visits, placed, parts, block_rows)
    return c.groupBy(*keys).cogroup(q.groupBy(*keys)).applyInPandas(
        compare, "query_id string, chunk_id string, distance double")


def nearest_chunks(queries: DataFrame, chunks: DataFrame, k: int = 5, block_rows: int = 2_000, cells: int = 256) -> DataFrame:
    """Exact k nearest chunks per query by Euclidean distance: (query_id, rank, chunk_id, distance).

    ``queries`` has (query_id, vector); ``chunks`` has (chunk_id, vector).
    Ties in distance go to the smaller chunk id.

    Chunks are grouped into at most ``cells`` cells of nearby vectors.  A query first looks into the cells that promise
    most; then only into those that may hold a chunk at least as near as the k-th found.  Cells are few, so their
    bounds fit on every machine; ``block_rows`` is about how many chunks of a large one, and how many queries, a task compares.
    """
    placed = materialize(_place(chunks.select("chunk_id", "vector"), cells), "placed-chunks")
    found = Cells(_boxes(placed))
    if not len(found.ids):
        return queries.sparkSession.createDataFrame([], "query_id string, rank int, chunk_id string, distance double")
    parts = F.create_map(*[F.lit(int(x)) for cell, size in zip(found.ids, found.sizes)
                           for x in (cell, math.ceil(size / block_rows))])[F.col("cell")]
    queries = materialize(queries.select("query_id", "vector"), "chunk-queries")

    def visits(batches):
        for batch in batches:
            rows = []
            for query_id, vector, *reach in batch.itertuples(index=False):
                vector = np.asarray(vector, "float64")
                chosen = found.first(vector, k)
                if reach:
                    near = np.flatnonzero(~(found.bounds(vector) > reach[0]))   # all, if fewer than k are known
                    chosen = np.setdiff1d(near, chosen)
                rows += [(query_id, vector, cell) for cell in found.ids[chosen]]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "cell"])

    schema = "query_id string, vector array<double>, cell int"
    first = materialize(_search(queries.mapInPandas(visits, schema), placed, k, parts, block_rows), "first-chunks")
    reach = top_k(first, ["query_id"], [F.asc("distance"), F.asc("chunk_id")], k).groupBy("query_id").agg(
        F.max(F.when(F.col("rank") == k, F.col("distance"))).alias("reach"))
    rest = _search(queries.join(reach, "query_id").mapInPandas(visits, schema), placed, k, parts, block_rows)
    return top_k(first.union(rest), ["query_id"], [F.asc("distance"), F.asc("chunk_id")], k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "chunk_id", "distance")


def retrieve_context(queries: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """Per query, the k nearest chunks concatenated in rank order with their source labels.

    ``chunks`` has (chunk_id, source, chunk, vector); ``queries`` has
    (query_id, query, vector).
    """
    hits = nearest_chunks(queries, chunks, k)
    labelled = hits.join(chunks.select("chunk_id", "source", "chunk"), "chunk_id")
    parts = F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "distance", "source", "chunk")))
    per_q = labelled.groupBy("query_id").agg(parts.alias("_hits"))
    context = F.array_join(F.transform("_hits", lambda h: F.concat(F.lit("["), h["source"], F.lit("] "), h["chunk"])),
                           "\n\n")
    return (queries.select("query_id", "query").join(per_q, "query_id", "left")
            .select("query_id", "query",
                    F.transform("_hits", lambda h: h["chunk_id"]).alias("chunk_ids"),
                    F.transform("_hits", lambda h: h["distance"]).alias("distances"),
                    context.alias("context")))
