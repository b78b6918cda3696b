"""Source mix against a plain apportionment, and its promises over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from opsdecide.llm.jobs import SOURCE_WEIGHTS, source_mix
from opsdecide.llm.mixing import apportion, mix_sources
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


def plain_targets(sizes, weights, volume=1.5, most=2.0):
    """Give out by weight; what a full source cannot take is shared again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), volume * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total, spent = sum(weight[s] for s in free), 0.0
        for s in list(free):
            add = min(left * weight[s] / total, most * sizes[s] - target[s])
            target[s] += add
            spent += add
            if target[s] >= most * sizes[s] - 1e-9:
                free.discard(s)
        left -= spent
    return target


def check(rows, docs, weights, near=0.05):
    words = [(d.doc_id, d.source, len([w for w in _split(d.text)])) for d in docs]
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, n) for i, _, n in words)
    source = {i: s for i, s, _ in words}
    sizes = defaultdict(int)
    for _, s, n in words:
        sizes[s] += n
    target, taken = plain_targets(sizes, weights), defaultdict(int)
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(target[s], abs=1e-6)
        assert 0 <= r.taken <= 2 * r["size"]
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= near * target[s] + 100


def _split(text):
    word = []
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            if word:
                yield "".join(word)
            word = []
        else:
            word.append(c)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mix_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = source_mix(spark, path).collect()
    check(rows, read_table(spark, path, "documents").collect(), SOURCE_WEIGHTS)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, source_mix(spark, path).collect()))


def test_mix_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, sources=[None, "b", "b", None, "a", "a", "É", "b", "a", "a", None, None])
    check(mix_sources(docs, (5, 2, 1), docs_per_shard=3, block_words=10).collect(), docs.collect(), (5, 2, 1))
    doubled = with_repeats(docs)
    assert mix_sources(doubled, (5, 2, 1)).count() == doubled.count()
    assert mix_sources(docs.limit(0), (5, 2, 1)).count() == 0
    assert {r.taken for r in mix_sources(docs.where("text is null"), (1,)).collect()} == {0}


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_highest_quotients(spark, seats):
    votes = {"a": 50.0, "b": 30.0, "c": 30.0, "d": 3.0, "e": 0.0, "f": 1e-3}
    won = Counter()
    for _ in range(seats):
        won[min(votes, key=lambda k: (-votes[k] / (2 * won[k] + 1), k))] += 1
    table = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "k string, v double, s long")
    assert {r.k: r.n for r in apportion(table, [], "k", "v", "s", "n").collect()} == {k: won[k] for k in votes}
