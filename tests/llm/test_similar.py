"""Similarity joins, repeated passages and components against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from opsdecide.llm.components import connected_components
from opsdecide.llm.embeddings import near_duplicate_vectors
from opsdecide.llm.jobs import similar_documents, similar_vectors
from opsdecide.llm.ngram_join import ngram_jaccard_groups
from opsdecide.llm.repeats import repeated_passages
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def plain_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    holders, overlap = defaultdict(list), defaultdict(int)
    for i, s in sets.items():
        for shingle in s:
            for j in holders[shingle]:
                overlap[j, i] += 1
            holders[shingle].append(i)
    links = [(a, b) for (a, b), n in overlap.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    return {i: (len(sets[i]), root) for i, root in roots(sets, links).items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in read_table(spark, path, "documents").collect()}
    rows = similar_documents(spark, path).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts, 4, 85)


@pytest.mark.parametrize("percent", [60, 80, 85, 100])
def test_groups_of_edited_texts(spark, percent):
    """Chains of edits around each size at which the grouping changes, and a passage that many texts share."""
    rng, texts = random.Random(percent), list(ODD_TEXTS)
    passage = [f"p{i}" for i in range(60)]
    for length in (1, 3, 6, 12, 40, 120, 230, 258, 500, 515, 900, 2050):
        words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(12):
            words = list(words)
            for _ in range(rng.randrange(1 + length // 60 + length // 9 * (percent < 85))):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
            if rng.random() < 0.4:
                words += [f"w{rng.randrange(10**6)}" for _ in range(length // 25)]
            texts.append(" ".join(words))
        texts += [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(length)]) for _ in range(5)]
    docs = documents(spark, texts)
    rows = ngram_jaccard_groups(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(dict(enumerate(texts)), 5, percent)


def test_groups_of_repeated_rows(spark):
    docs = with_repeats(documents(spark, ODD_TEXTS))
    assert ngram_jaccard_groups(docs).count() == docs.count()
    assert ngram_jaccard_groups(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    rows = connected_components(spark.createDataFrame(links + [(5, 5), (None, 3)], "a long, b long")).collect()
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert {r.node: r.component for r in rows} == {i: r for i, r in roots(range(400), links).items() if i in linked}


def check_vectors(rows, vectors, threshold=0.9):
    good = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(np.array(v, float)).all()
            and any(v)}
    links = [(a, b) for a in good for b in good if a < b and len(good[a]) == len(good[b])
             and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= threshold]
    degree = defaultdict(int)
    for link in links:
        for i in link:
            degree[i] += 1
    expected = {i: (degree[i], root, root == i) for i, root in roots(vectors, links).items()}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == expected and len(rows) == len(vectors)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vectors_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    vectors = {r.vec_id: r.embedding for r in read_table(spark, path, "embeddings").collect()}
    check_vectors(similar_vectors(spark, path).collect(), vectors)


def test_odd_vectors(spark):
    vectors = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0],
               [1.0, 0.1], [1.0, 0.1], [1.0, 0.0, 0.0], [-1.0, 0.0], [1.0, 0.6], [1e-30, 0.0], [1e30, 1e30]]
    table = spark.createDataFrame([(i, v, 3, "x") for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, copies int, vector string")
    check_vectors(near_duplicate_vectors(table).collect(), dict(enumerate(vectors)))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_repeated_passages(spark):
    rng = random.Random(8)

    def fresh(n):
        return [f"w{rng.randrange(10**7)}" for _ in range(n)]

    long_, short, inner = fresh(55), fresh(49), fresh(60)
    texts = [fresh(30) + long_ + fresh(90), fresh(200) + long_, fresh(10) + short + fresh(9), short + fresh(70),
             inner + fresh(5) + inner, fresh(80), fresh(20) + long_ + fresh(1)]
    copy = fresh(70)
    texts = [" ".join(t) for t in [*texts, copy, copy]] + ODD_TEXTS[:8]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(docs).collect()}
    assert found == {(0, 30, 85), (1, 200, 255), (6, 20, 75), (7, 0, 70), (8, 0, 70)}
    assert all(r.other_id not in (None, r.doc_id) for r in repeated_passages(docs).collect())
    assert repeated_passages(docs.limit(0)).count() == 0
    repeated_passages(with_repeats(docs)).collect()


def fresh_words(rng, n):
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def test_copied_texts_keep_their_passages(spark):
    rng = random.Random(9)
    shared = fresh_words(rng, 60)
    a, b = fresh_words(rng, 20) + shared, shared + fresh_words(rng, 30)
    rows = repeated_passages(documents(spark, [" ".join(t) for t in (a, a, b, b)])).collect()
    assert {(r.doc_id, r.first_word, r.end_word) for r in rows} == {
        (0, 0, 80), (1, 0, 80), (0, 20, 80), (1, 20, 80), (2, 0, 90), (3, 0, 90), (2, 0, 60), (3, 0, 60)}
    assert set(roots(range(4), [(r.doc_id, r.other_id) for r in rows]).values()) == {0}


def test_touching_passages_name_a_document_each(spark):
    rng, texts = random.Random(10), []
    for _ in range(4):
        left, right = fresh_words(rng, 60), fresh_words(rng, 60)
        texts += [left + right, left + fresh_words(rng, 9), fresh_words(rng, 9) + right, fresh_words(rng, 8) + right]
    rows = repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.first_word, r.end_word) for r in rows if r.doc_id % 4 == 0} == {(0, 120)}
    assert roots(range(16), [(r.doc_id, r.other_id) for r in rows]) == {i: i // 4 * 4 for i in range(16)}
