"""Bitmaps never let two sets seem further apart than they are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from opsdecide.llm.ngram_join import Bitmaps, _index_entry


def test_bitmaps_bound_the_difference():
    rng, sets = np.random.default_rng(1), []
    for size in (1, 5, 30, 100, 255, 256, 300, 1000, 1020, 5000, 20_000):
        for changed in (0, 20, 4):
            one = rng.integers(0, 2**63, size, dtype=np.uint64)
            new = rng.integers(0, 2**63, size // changed if changed else 0, dtype=np.uint64)
            sets += [np.unique(one), np.unique(np.concatenate([one[len(new) // 2:], new]))]
    bitmaps = Bitmaps(pa.array([_index_entry(s, 80)[2] for s in sets], pa.list_(pa.int64())))
    i = np.concatenate([np.arange(0, len(sets), 2), np.arange(len(sets) - 1)])
    j = np.concatenate([np.arange(1, len(sets), 2), np.arange(1, len(sets))])
    apart = np.array([len(np.setxor1d(sets[a], sets[b])) for a, b in zip(i, j)])
    found = bitmaps.apart(i, j)
    assert (found <= apart).all() and (found[:33] >= 0.8 * apart[:33] - 1).all()
