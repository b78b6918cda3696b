"""Near-duplicate vectors by cosine, compared tile by tile along principal axes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdecide.llm.components import connected_components
from opsdecide.session import materialize

TILE = 4096
STEP = 16   # dimensions added before the next bound


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, sample: int) -> np.ndarray:
    """Orthogonal axes by falling variance, from at most ``sample`` vectors.  They only order the work."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
    x = _matrix(rows["vector"])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Row pairs of ``a`` and ``b`` with cosine ``threshold`` or more.

    Leading coordinates are multiplied first.  What the others can add is at most the product of the two
    suffix norms, so a pair is dropped as soon as it cannot reach the threshold.
    """
    cuts = range(0, a.shape[1], STEP)
    rest_a, rest_b = ([np.linalg.norm(x[:, cut + STEP:], axis=1) for cut in cuts] for x in (a, b))
    for top in range(0, len(a), 512):
        part = a[top:top + 512, :STEP] @ b[:, :STEP].T
        i, j = np.nonzero(part + np.outer(rest_a[0][top:top + 512], rest_b[0]) >= threshold - 1e-12)
        total, i = part[i, j], i + top
        for k, cut in enumerate(cuts[1:], 1):
            total = total + np.einsum("ij,ij->i", a[i, cut:cut + STEP], b[j, cut:cut + STEP])
            keep = total + rest_a[k][i] * rest_b[k][j] >= threshold - 1e-12
            i, j, total = i[keep], j[keep], total[keep]
        keep = total >= threshold
        yield i[keep], j[keep]


def _forest(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """Label every item with the smallest item that the links ``i, j`` join it to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(vectors: DataFrame, threshold: float, sample: int) -> DataFrame:
    """``vec_id, n, other``: numbers of linked vectors, and links enough to join what is connected."""
    axes = principal_axes(vectors, sample)
    tiles = -(-vectors.count() // TILE)

    def rotate(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"))
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True) @ axes
            turned = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.record_batch([batch.column("vec_id"), batch.column("copies"), turned],
                                  ["vec_id", "copies", "vector"])

    rows = vectors.mapInArrow(rotate, "vec_id long, copies long, vector array<double>")
    rows = (rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))))

    def compare(key, table):
        low, high = (k.as_py() for k in key)
        ids, copies, tile = (table[c].to_numpy() for c in ("vec_id", "copies", "tile"))
        x = _matrix(table["vector"])
        left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        found = [(left[i], right[j]) for i, j in close_pairs(x[left], x[right], threshold)]
        i, j = (np.concatenate(f) for f in zip(*found)) if found else (left[:0], left[:0])
        if low == high:
            i, j = i[i < j], j[i < j]
        n = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        other, linked = _forest(i, j, len(ids)), np.flatnonzero(n)
        return pa.table({"vec_id": ids[linked], "n": n[linked].astype(np.int64), "other": ids[other[linked]]})

    return (rows.groupBy(F.least("tile", "partner").alias("low"), F.greatest("tile", "partner").alias("high"))
            .applyInArrow(compare, "vec_id long, n long, other long"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, sample: int = 10_000, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector, linked at cosine ``threshold`` or more.

    Equal vectors are compared once and counted as often as they occur.  The others are dealt into tiles;
    each pair of tiles is one task that returns counts and a spanning set of links, never all pairs.
    NULL, empty and zero vectors, and those with NULL, infinite or undefined components, link with nothing; nor
    do vectors of different lengths.  Repeated ids get a row each with the sums of that id.  Other columns are
    ignored; an empty table gives no rows.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists(vector, lambda v: v != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(sound, vector).alias("vector"))
    groups = (rows.where("vector is not null and vec_id is not null").groupBy("vector")
              .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    groups = materialize(groups, "vectors")
    found = None
    for (size,) in groups.select(F.size("vector")).distinct().collect():
        part = _compare(groups.where(F.size("vector") == size), threshold, sample)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = materialize(found, "vector-links")
    parts = connected_components(found, "vec_id", "other").withColumnRenamed("node", "first")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    named = (groups.withColumnRenamed("vec_id", "first").join(counts, "first", "left").join(parts, "first", "left")
             .where("n is not null or copies > 1")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
