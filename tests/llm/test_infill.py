"""Infilling texts against plain slicing over a whole table, and exact round trips."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from opsdecide.llm.infill import infill_texts, restorer
from opsdecide.llm.jobs import infilled_documents
from opsdecide.sources.raw import read_table
from tests.llm.rows import ODD_TEXTS, documents, with_repeats


def sliced(doc_id, text, rate=100, suffix_first=50):
    """Form, units, lengths and output of one text, from its list of lines."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or three % 100 >= rate:
        return "plain", len(units), None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if four % 100 < suffix_first:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_infilling_a_table(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = Counter()
    for d in read_table(spark, path, "documents").collect():
        form, *numbers, output = sliced(d.doc_id, d.text)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (output, d.text or ""))
        expected[d.doc_id, numbers[0], form, *numbers[1:], *digests] += 1
    assert Counter(map(tuple, infilled_documents(spark, path).collect())) == expected


def test_odd_texts_come_back(spark):
    texts = ["a\nb\n", "\n\n\n", "x <S> y", "é\nßü\n<", ">\nP>\n<M", "no end", "line\n" * 200_000, *ODD_TEXTS] * 3
    docs = with_repeats(documents(spark, texts))
    found = infill_texts(docs, rate=80, suffix_first=30)
    assert Counter(map(tuple, found.collect())) == Counter(
        (d.doc_id, *sliced(d.doc_id, d.text, 80, 30)) for d in docs.collect())
    back = found.select("doc_id", restorer()("output", "form"))
    assert Counter(map(tuple, back.collect())) == Counter((d.doc_id, d.text or "") for d in docs.collect())
    assert infill_texts(docs.limit(0)).count() == 0


def test_other_sentinels(spark):
    docs = documents(spark, [f"one {n}\ntwo\nthree" for n in range(20)])
    marks = ("<|prefix|>", "<|suffix|>", "[m]")
    found = infill_texts(docs, sentinels=marks)
    assert {r[0] for r in found.select(restorer(marks)("output", "form")).collect()} == {r.text for r in docs.collect()}
    with pytest.raises(ValueError):
        infill_texts(docs, sentinels=("<a<", "<b", "c"))
