"""Pairs of similar texts are found however many tiles hold their shingle sets."""

from __future__ import annotations

from opsdecide.llm import ngram_join


def test_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BOX_SHINGLES", 300)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1:])) for i in range(0, 24)] + [(99, "far from all the others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.ngram_jaccard_groups(docs).collect()}
    assert found == {i: 0 for i in range(24)} | {99: 99}
