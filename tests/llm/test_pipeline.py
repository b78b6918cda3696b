"""The stages one by one over whole tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from opsdecide.session import materialize
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stages(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = read_table(spark, path, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, path), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 500
    tokens = corpus_pipeline.encode(spark, docs, path)
    assert tokens.where("intact").count() == counts[-1]


def test_odd_rows(spark, sf0001):
    docs = with_repeats(documents(spark, ODD_TEXTS))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, sf0001).collect()
    kept = corpus_pipeline.drop_copies(spark, documents(spark, ODD_TEXTS), sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8, 9, 11]


def test_one_row_stays_of_every_group(spark, sf0001):
    rows = [(1, "alpha"), (1, "alpha"), (2, "alpha"), (2, "only here"), (None, "alpha"), (None, "beta"), (None, "beta"),
            (3, "gamma"), (None, "delta"), (4, "gamma"), (4, "gamma")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
            ("alpha", 1), ("beta", None), ("delta", None), ("gamma", 3), ("only here", 2)]
