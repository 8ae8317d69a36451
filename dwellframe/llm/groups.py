"""Sorted rows as batches that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def changes(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Rows that begin a new group; ``keys`` are never null."""
    new = np.ones(table.num_rows, bool)
    if table.num_rows:
        new[1:] = False
        for key in keys:
            column = table.column(key)
            new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Tables of rows sorted by ``keys``; each group lies in a single table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = changes(batch, keys)
        if len(starts) > 1:
            last = int(starts[-1])
            yield pa.Table.from_batches([*held, batch[:last]]).combine_chunks()
            held = [batch[last:]]
        elif len(starts):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
