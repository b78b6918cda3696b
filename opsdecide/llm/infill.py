"""Fill-in-the-middle texts: cut between lines, marked, and put in order by rotating blocks of bytes in place."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")   # before the prefix, the suffix and the middle
_PARTS = "struct<form:string,n:long,prefix_chars:long,middle_chars:long,output:string>"


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end``: turn each round, then both together."""
    for low, high in ((start, cut), (cut, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1]


def unit_start(text: bytes, units: int) -> int:
    """Where unit number ``units`` of a text starts; a unit is a line with its line feed, or what follows the last."""
    at = 0
    for _ in range(units):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def arrange(text: bytes, cuts: tuple[int, int], suffix_first: bool, sentinels: Sequence[bytes]) -> bytearray:
    """Prefix, suffix, middle (or suffix, prefix, middle), each behind its sentinel."""
    before, after, between = sentinels
    buffer = bytearray(text)
    buffer[cuts[1]:cuts[1]] = after
    buffer[cuts[0]:cuts[0]] = between
    buffer[:0] = before
    middle = len(before) + cuts[0]
    suffix = len(before) + len(between) + cuts[1]
    rotate(buffer, middle, suffix, len(buffer))
    if suffix_first:
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def rearrange(output: bytes, form: str, sentinels: Sequence[bytes]) -> bytearray:
    """The text that ``arrange`` was given: the same rotations backwards, then the sentinels go."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    before, after, between = sentinels
    middle = buffer.find(between)
    if form == "spm":
        rotate(buffer, 0, buffer.find(before), middle)
    suffix = buffer.find(after)
    rotate(buffer, suffix, middle, len(buffer))
    for sentinel in (after, between, before):
        at = buffer.find(sentinel)
        del buffer[at:at + len(sentinel)]
    return buffer


def _chars(text: bytes) -> int:
    return len(text.decode())


def _encoded(sentinels: Sequence[str]) -> list[bytes]:
    marks = [s.encode() for s in sentinels]
    borders = any(a[:n] == b[-n:] for a in marks for b in marks for n in range(1, min(len(a), len(b)) + (a is not b)))
    if len(marks) != 3 or not all(marks) or borders:
        raise ValueError("three sentinels are needed, none of which may begin as another one ends")
    return marks


def _arranger(sentinels: Sequence[str]):
    marks = _encoded(sentinels)

    @F.arrow_udf(_PARTS)
    def arranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            rows = []
            for text, one, two, wanted, suffix_first in zip(texts.cast(pa.binary()), *draws):
                text = text.as_py() or b""
                n = text.count(b"\n") + (text[-1:] not in (b"", b"\n"))
                if not text or not wanted.as_py() or any(mark in text for mark in marks):
                    rows.append(("plain", n, None, None, text.decode()))
                    continue
                low, high = (unit_start(text, units) for units in sorted((one.as_py() % (n + 1), two.as_py() % (n + 1))))
                first = suffix_first.as_py()
                rows.append(("spm" if first else "psm", n, _chars(text[:low]), _chars(text[low:high]),
                             arrange(text, (low, high), first, marks).decode()))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["form", "n", "prefix_chars", "middle_chars", "output"])

    return arranged


def restorer(sentinels: Sequence[str] = SENTINELS):
    """A column function: an output and its form to the text it was made from.  NULL gives NULL."""
    marks = _encoded(sentinels)

    @F.arrow_udf("string")
    def restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([rearrange(output.as_py(), form.as_py(), marks).decode() if output.is_valid else None
                            for output, form in zip(outputs.cast(pa.binary()), forms)], pa.string())

    return restored


def infill_texts(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7,
                 sentinels: Sequence[str] = SENTINELS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, form, n, prefix_chars, middle_chars, output``: every text arranged for infilling.

    A text of ``n`` lines is cut at two places between lines, drawn from a hash of seed and id.  ``rate`` percent
    of the texts are arranged, of these ``suffix_first`` percent as suffix, prefix, middle (``spm``), the others as
    prefix, suffix, middle (``psm``).  The others stay ``plain``, as do texts that hold a sentinel; they have no cuts.
    NULL texts count as empty, and empty ones stay plain.  A NULL id draws like an empty one, and rows that repeat
    an id draw alike.  Other columns are ignored; an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    one, two, three, four = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    parts = _arranger(sentinels)(F.col(text_col), one, two, three % 100 < rate, four % 100 < suffix_first)
    return docs.select(F.col(id_col).alias("doc_id"), parts.alias("parts")).select("doc_id", "parts.*")
