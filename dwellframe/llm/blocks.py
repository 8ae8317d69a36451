"""Texts of Arrow batches as byte blocks of bounded size, with vectorised hashes.

A block holds whole texts back to back. Work arrays are several times as large
as the text they describe, so a batch is handled block by block; a text longer
than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
#: An odd multiplier has an inverse modulo 2**64, so hashes of any stretch follow from prefix sums.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    first: int  # index of the first text in the batch
    data: np.ndarray  # bytes
    bounds: np.ndarray  # where each text begins, and the end of the last


class Words(NamedTuple):
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # index of each text's first word, and the number of words


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order; null is an empty text."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    done = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        n = len(chunk)
        if n:
            _, offsets, data = chunk.buffers()
            at = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + n + 1]
            raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
            i = 0
            while i < n:
                j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
                yield Block(done + i, raw[at[i] : at[j]], at[i : j + 1] - at[i])
                i = j
        done += n


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            p = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            p[0] = 1
            _powers[k] = np.multiply.accumulate(p)
    return _powers[0], _powers[1]


class PrefixHashes:
    """Hashes of any stretch of a byte array from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.down[begins])


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are stretches without ASCII white space or control characters."""
    solid = data > 32
    before = np.empty_like(solid)
    before[1:] = solid[:-1]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    before[starts] = False
    begins = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(PrefixHashes(data).of(begins, ends), begins, ends, np.searchsorted(begins, bounds))


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k words in a row within a text, and each text's bounds among them."""
    n = len(hashes) - k + 1
    counts = np.maximum(np.diff(bounds) - k + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or not out[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    acc = hashes[:n].copy()
    for j in range(1, k):
        acc = acc * _BASE + hashes[j : j + n]
    inside = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    return mix(acc[inside]), out


def per_text(values: np.ndarray, bounds: np.ndarray, how: np.ufunc = np.add, empty: float = 0) -> np.ndarray:
    """Reduce the values of each text; texts without values get ``empty``."""
    sizes = np.diff(bounds)
    out = np.full(len(sizes), empty, values.dtype if how is not np.add or values.dtype.kind == "f" else np.int64)
    full = sizes > 0
    if full.any():
        out[full] = how.reduceat(values if values.dtype != bool else values.astype(np.int64), bounds[:-1][full])
    return out
