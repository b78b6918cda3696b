"""Small document tables made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, label string, size int"


def documents(spark, texts, sources=None, langs=None):
    """Documents with extra columns whose names the operators also use inside."""
    rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 7, "x", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "One  two", "one two", "é" * 3, "a " * 3000, "x" * 50_000, None, "\x00 \x0b b"]


def with_repeats(docs):
    """Every row twice, and one without an id."""
    return docs.union(docs).union(docs.limit(1).selectExpr("cast(null as long)", *docs.columns[1:]))
