"""Exact copies and sharding, against plain Python over whole tables and odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from opsdecide.llm.exact_copies import exact_copies
from opsdecide.llm.jobs import copied_documents, document_shards
from opsdecide.llm.sharding import shard_records
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


def check_copies(rows, docs):
    groups = defaultdict(list)
    for r in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((i, keep, len(ids), i == keep, digest) for i in ids)
    assert Counter(map(tuple, rows)) == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_of_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    check_copies(copied_documents(spark, path).collect(), read_table(spark, path, "documents").collect())


def test_copies_of_odd_rows(spark):
    docs = with_repeats(documents(spark, ODD_TEXTS + ["one"] * 50))
    check_copies(exact_copies(docs, runs=27, fan_in=3).collect(), docs.collect())
    assert exact_copies(docs.limit(0)).count() == 0


def check_shards(rows, docs, shards):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d.doc_id, len((d.text or "").encode()) + 8, crc32((d.text or "").encode())) for d in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert 0 <= r.shard < shards and r.grown_shard in (r.shard, shards) and r.law == "key"
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r.doc_id for r in rows})


def test_shards_of_a_table(spark, sf001):
    rows = document_shards(spark, sf001).collect()
    check_shards(rows, read_table(spark, sf001, "documents").collect(), 24)
    assert 15 <= sum(r.grown_shard == 24 for r in rows) <= 70


def test_weighted_shards_of_odd_rows(spark):
    docs = with_repeats(documents(spark, ODD_TEXTS))
    check_shards(shard_records(docs, [1.0] * 5, slices=3).collect(), docs.collect(), 5)
    many = spark.range(30_000).selectExpr("id as doc_id", "'' as text")
    shares = Counter(r.shard for r in shard_records(many, [3.0, 1.0, 0.0]).collect())
    assert set(shares) == {0, 1} and 0.73 < shares[0] / 30_000 < 0.77
    assert shard_records(docs.limit(0), [1.0]).count() == 0
