"""Best inner products against all scores of a table and of odd vectors."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opsdecide.llm.jobs import closest_vectors
from opsdecide.llm.top_vectors import top_vectors
from opsdecide.sources.raw import read_table


def ranked(rows, k):
    """``(query, rank, id, score)`` from every pair, for rows of ``(id, vector)`` with ids divisible by 100 as queries."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    queries, out = {}, Counter()
    for i, v in whole:
        if i % 100 == 0:
            queries[i] = min(queries.get(i, v), v)
    for i, v in queries.items():
        scores = [(-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(v, w)))), j)
                  for j, w in whole if j != i and len(w) == len(v)]
        out.update((i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_best_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, path, "embeddings").collect()]
    assert Counter(map(tuple, closest_vectors(spark, path).collect())) == ranked(rows, 10)


def test_odd_vectors_ties_and_spans(spark):
    draw = random.Random(5)
    rows = [(i, [float(draw.randint(-2, 2)) for _ in range(19)]) for i in range(400)]
    rows += [(400, None), (500, []), (600, [math.nan] * 19), (700, [math.inf] + [0.0] * 18), (800, [None] + [1.0] * 18),
             (900, [0.0] * 19), (1000, [1e200] + [1.0] * 18), (1001, [-1e200] * 19), (None, [1.0] * 19), (1100, [1.0, 2.0]),
             (1101, [2.0, 1.0]), (1102, [2.0, 1.0]), *rows[195:210]]
    table = spark.createDataFrame([(*row, "x", 1, 1) for row in rows],
                                  "vec_id long, embedding array<double>, vector string, block int, score int")
    asks = F.col("vec_id") % 100 == 0
    for span in (50, 16_384):
        assert Counter(map(tuple, top_vectors(table, asks, k=7, span=span).collect())) == ranked(rows, 7)
    assert top_vectors(table.limit(0), asks).count() == 0
