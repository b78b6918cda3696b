"""Language and quality models by held-out accuracy, and on odd rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from opsdecide.llm import language, quality
from opsdecide.llm.jobs import document_languages, document_quality
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


def test_held_out_languages(spark, sf001):
    rows = document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and 200 < len(held_out) < 300
    assert sum(r.lang_pred == r.lang for r in held_out) / len(held_out) > 0.97


def test_languages_of_odd_rows(spark):
    texts = ["the cat and the dog", "der Hund und die Katze"] * 4
    model = language.fit_languages(documents(spark, texts, langs=["en", "de"] * 4))
    docs = with_repeats(documents(spark, ODD_TEXTS + ["the dogs", "die Hunde", "123 !", "² ½"]))
    rows = language.identify_languages(docs, model).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert [found[i][0] for i in (0, 1, 2, 12, 13, 14, 15)] == ["und", "und", "und", "en", "de", "und", "und"]
    empty = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}


def test_held_out_quality(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    taught = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0)
    score = quality.quality_score(quality.fit_quality(docs, taught))
    rows = (docs.join(labels, "doc_id").join(taught.select("doc_id"), "doc_id", "left_anti")
            .select("quality", (score("text", "lang", "source") >= 0.5).alias("good")).collect())
    seen = Counter((r.quality, r.good) for r in rows)
    assert seen[1, False] <= 0.02 * (seen[1, True] + seen[1, False])
    assert seen[0, True] <= 0.1 * (seen[0, True] + seen[0, False]) + 1


def test_quality_of_odd_rows(spark, odd):
    assert document_quality(spark, odd).count() == 1000
    docs = with_repeats(documents(spark, ODD_TEXTS))
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 1)], "doc_id long, quality int")
    assert quality.fit_quality(docs, labels) is None and quality.fit_quality(docs.limit(0), labels) is None
    assert {r[0] for r in docs.select(quality.quality_score(None)("text", "lang", "source")).collect()} == {1.0}


def test_few_labels_of_many_documents(spark):
    texts = ["$$$ WIN 777 ### NOW", "The river runs past the old mill.", "The old mill stands by the river."] * 1000
    labels = spark.createDataFrame([(i, min(i % 3, 1)) for i in range(60)], "doc_id long, quality int")
    docs = documents(spark, texts, sources=["s"] * len(texts))
    score = quality.quality_score(quality.fit_quality(docs, labels, max_docs=200))
    kept = docs.where(score("text", "lang", "source") >= 0.5).select("text").distinct().collect()
    assert {r.text for r in kept} == set(texts[1:3])


def test_rare_language_keeps_its_rows(spark):
    texts = ["the cat and the dog"] * 5000 + ["der Hund und die Katze"] * 3
    docs = documents(spark, texts, langs=["en"] * 5000 + ["de"] * 3)
    model = language.fit_languages(docs, max_docs=50)
    assert model.languages == ["de", "en"] and {"hund", "katze", "cat"} <= set(model.words)
