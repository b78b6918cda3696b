"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of bytes other than space and the control characters 0x09-0x0D.
Hashes are 64 bits wide; two different words or shingles share one with a
probability of about 5e-20.
"""

from __future__ import annotations

import numpy as np

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values; equal inputs and salts give equal outputs."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


class Words:
    """The words of a run of texts: byte spans, owning row and a 64-bit hash for each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        is_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
        first, last = is_word.copy(), is_word.copy()
        first[1:] &= ~is_word[:-1]
        last[:-1] &= ~is_word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        first[inner] = is_word[inner]
        last[inner - 1] = is_word[inner - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data)
        self.data, self.offsets = data, offsets
        self.hash = _span_hashes(data, self.start, self.end)
        self.bounds = np.searchsorted(self.row, np.arange(len(offsets)))


def _span_hashes(data, start, end):
    """Polynomial hash of each span from one running sum (arithmetic modulo 2**64)."""
    value = mix(np.arange(256, dtype=np.uint64))[data]
    power = np.full(len(data) + 1, _ODD, np.uint64)
    inverse = np.full(len(data) + 1, np.uint64(pow(int(_ODD), -1, 2**64)), np.uint64)
    power[0] = inverse[0] = 1
    np.cumprod(power, out=power)
    np.cumprod(inverse, out=inverse)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value * power[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def text_slices(column, lower: bool = False):
    """``(first row, Words)`` for consecutive slices of an Arrow string array, NULL read as empty.

    A slice holds whole texts of at most 1 MiB together, or one longer text, which bounds memory.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offset_buffer, buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(column))
        yield at, Words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], lower)
        at = to


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out, done, run, length = None, 0, words, 1
    while length <= size:
        if size & length:
            part = run[done:len(words) - size + 1 + done]
            out = part if out is None else mix(out * _ODD + part)
            done += length
        if 2 * length <= size:
            run = mix(run[:-length] * _ODD + run[length:])
        length *= 2
    return mix(out, size)
