"""BPE against the public encoder of the same vocabulary, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from opsdecide.llm import bpe
from opsdecide.llm.jobs import encoded_documents, vocabulary
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def public():
    return tiktoken.Encoding("public", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary(), special_tokens={})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_table_matches_public_encoder(spark, request, folder, public):
    path = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, path, "documents").collect()}
    for r in encoded_documents(spark, path).collect():
        ids = public.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_texts_and_long_pieces(spark, public):
    texts = ODD_TEXTS + ["don't  stop  \U0001f600🇦🇷 ́x", "ab" * 40_000, " " * 30_000 + "x", "0" * 9_999, "!?" * 5_000]
    ranks = vocabulary()
    docs = documents(spark, texts).withColumn("ids", bpe.encoder(ranks)("text"))
    rows = docs.withColumn("back", bpe.decoder(ranks)("ids")).collect()
    for r in rows:
        assert r.ids == public.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "")
    assert docs.limit(0).count() == 0


def test_ids_and_decoded_bytes_take_one_python_step(spark, sf0001):
    ranks = vocabulary()
    coded = documents(spark, ODD_TEXTS).select("text", bpe.round_trip(ranks)("text").alias("coded"), bpe.encoder(ranks)("text").alias("ids"))
    for r in coded.collect():
        assert r.coded.ids == r.ids and bytes(r.coded.decoded).decode() == (r.text or "")
    tokens = corpus_pipeline.encode(spark, documents(spark, ODD_TEXTS), sf0001)
    assert tokens._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_vocabulary_out_of_order():
    """A lower rank that a merge uncovers goes first, as in a queue of single places."""
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 300, b"abc": 260, b"ca": 290, b"bab": 310}
    public = tiktoken.Encoding("mixed", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    pieces = ["ababcab", "cabcabab", "aabbcc", "abcabc"]
    got = bpe.encode_pieces([p.encode() for p in pieces], bpe.Merges(ranks))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in got] == [public.encode_ordinary(p) for p in pieces]
