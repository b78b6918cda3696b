"""Reading sorted partitions key by key, batch by batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def stretches(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """``(key, rows)`` for every stretch of rows with equal keys.  One that runs on in the next batch comes again."""
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows - 1, bool)
        for name in keys:
            column = batch.column(name)
            before, after = column.slice(0, len(column) - 1), column.slice(1)
            differs = pc.fill_null(pc.not_equal(before, after), False)
            new |= pc.or_(differs, pc.xor(pc.is_null(before), pc.is_null(after))).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:]):
            yield tuple(batch.column(name)[start].as_py() for name in keys), batch.slice(start, end - start)
