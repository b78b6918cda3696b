"""Quality classifier from two views that teach each other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsdecide.llm.hashing import mix, text_slices

BUCKETS = 32   # hashed values of each metadata column


def content_features(texts: pa.Array) -> np.ndarray:
    """One row per text: its length and the make-up of its characters and words, NULL read as empty."""
    out = []
    for _, words in text_slices(texts):
        data, offsets, rows = words.data, words.offsets, len(words.offsets) - 1
        upper = (data >= 65) & (data <= 90)
        lower = (data >= 97) & (data <= 122)
        digit = (data >= 48) & (data <= 57)
        stop = np.isin(data, np.frombuffer(b",.;:'\"-?()", np.uint8))
        symbol = (data > 32) & (data < 127) & ~(upper | lower | digit | stop)

        def count(mask):
            return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[offsets])

        size, letters = np.maximum(np.diff(offsets), 1), np.maximum(count(upper | lower), 1)
        n = np.diff(words.bounds)
        some = np.maximum(n, 1)
        own = words.hash ^ mix(words.row.astype(np.uint64))
        again = np.zeros(len(own), bool)
        again[1:] = own[1:] == own[:-1]
        _, first = np.unique(own, return_index=True)
        distinct = np.bincount(words.row[first], minlength=rows)
        out.append(np.column_stack([
            np.log1p(n), count(upper) / letters, count(digit) / size, count(stop) / size, count(symbol) / size,
            np.bincount(words.row[again], minlength=rows) / some, distinct / some, np.log1p(size / some),
            np.sqrt(count(symbol) / size), np.sqrt(count(upper) / letters)]))
    return np.concatenate(out) if out else np.empty((0, 10))


def metadata_features(columns: list[pa.Array]) -> np.ndarray:
    """Hashed values of each metadata column; NULL is a value of its own."""
    rows = len(columns[0]) if columns else 0
    out = np.zeros((rows, BUCKETS * len(columns)))
    for k, column in enumerate(columns):
        bucket = [crc32(repr(v).encode()) % BUCKETS for v in column.to_pylist()]
        out[np.arange(rows), k * BUCKETS + np.array(bucket, int)] = 1
    return out


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
        weight, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
        penalty[0] = 1e-3
        for _ in range(25):
            p = _probability(z @ weight)
            step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty),
                                   z.T @ (y - p) - penalty * weight)
            weight = weight + step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weight)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weight[0] + (x - self.mean) / self.scale @ self.weight[1:], -30, 30)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class QualityModel:
    """A classifier and its calibration for each view, and the log odds of a good document."""

    views: list[Logistic]
    calibrations: list[Logistic]
    prior: float

    def probability(self, views: list[np.ndarray]) -> np.ndarray:
        """Calibrated log odds of the views add up, the shared prior counted once."""
        total = np.full(len(views[0]), self.prior)
        for view, calibration, x in zip(self.views, self.calibrations, views):
            total += calibration.logit(view.logit(x)[:, None]) - self.prior
        return _probability(total)


def _co_train(views, y, rounds, confident):
    """``y``: 1, 0, or NaN for rows without a label.  Returns None unless both classes have 10 labels."""
    labelled = np.flatnonzero(~np.isnan(y))
    held_out, taught = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    if min((y[s] == v).sum() for s in (taught, held_out) for v in (0, 1)) < 2 or min((y == 0).sum(), (y == 1).sum()) < 10:
        return None
    own = [np.full(len(y), np.nan) for _ in views]
    for labels in own:
        labels[taught] = y[taught]
    pool = np.isnan(y)
    models = []
    for turn in range(rounds + 1):
        models = [Logistic.fit(x[~np.isnan(labels)], labels[~np.isnan(labels)]) for x, labels in zip(views, own)]
        if turn == rounds:
            break
        for k, model in enumerate(models):
            p, other = _probability(model.logit(views[k])), own[1 - k]
            sure = pool & np.isnan(other) & (np.maximum(p, 1 - p) >= confident)
            other[sure] = p[sure] >= 0.5
    calibrations = [Logistic.fit(m.logit(x[held_out])[:, None], y[held_out]) for m, x in zip(models, views)]
    share = y[held_out].mean()
    return QualityModel(models, calibrations, float(np.log(share / (1 - share))))


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("lang", "source"),
                max_docs: int = 20_000, rounds: int = 3, confident: float = 0.98, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Co-train a classifier of text content and one of page metadata.

    Reads about ``max_docs`` labelled documents at most and as many unlabelled ones, chosen by a hash of their id, so
    that a few labels count in full however many documents there are.  In each of ``rounds`` rounds a
    view labels the unlabelled documents that it is ``confident`` about, for the other view to learn from.
    A quarter of the labelled ones is held out to calibrate both.  Repeated labels of a document count as the
    lowest, NULL labels as none.  With fewer than ten labels of either class among those read there is no model: ``None``.
    """
    doc_id = F.col(id_col).cast("long").alias("doc_id")
    marks = labels.groupBy(doc_id).agg(F.min(label_col).cast("double").alias("y")).where("y is not null")
    ids = docs.select(doc_id).join(marks, "doc_id", "left").withColumn("known", F.col("y").isNotNull())
    sizes = {r["known"]: r["count"] for r in ids.groupBy("known").count().collect()}
    known, unknown = (int(min(1.0, max_docs / sizes.get(k, 1)) * 1_000_000) for k in (True, False))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < F.when(F.col("known"), known).otherwise(unknown)
    chosen = ids.where(drawn).select(F.col("doc_id").alias("chosen_id"), "y").distinct()

    def features(batches):
        for batch in batches:
            x = np.column_stack([content_features(batch.column(2)), metadata_features(batch.columns[3:])])
            rows = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.record_batch([*batch.columns[:2], rows], ["doc_id", "y", "x"])

    rows = docs.join(F.broadcast(chosen), F.col(id_col).cast("long").eqNullSafe(F.col("chosen_id"))).select(
        doc_id, "y", F.col(text_col), *[F.col(c) for c in metadata])
    table = rows.mapInArrow(features, "doc_id long, y double, x array<double>").toPandas()
    if table.empty:
        return None
    table = table.sort_values("doc_id", kind="stable")
    x = np.array([np.asarray(r, dtype=float) for r in table["x"]])
    content = x.shape[1] - BUCKETS * len(metadata)
    return _co_train([x[:, :content], x[:, content:]], table["y"].to_numpy(float), rounds, confident)


def quality_score(model: QualityModel | None):
    """A column function of text and the metadata columns: the probability that a document is good.

    NULL text counts as empty.  Without a model every document scores 1.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, *metadata in batches:
            if model is None:
                yield pa.array(np.ones(len(text)))
            else:
                yield pa.array(model.probability([content_features(text), metadata_features(metadata)]))

    return score
