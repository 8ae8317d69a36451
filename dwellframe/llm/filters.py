"""Bitmaps of fixed size that tell which keys are worth a closer look.

A key whose bit is not set is certainly not wanted. With more data more bits are
set, and more keys pass that needn't; none is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellframe.llm.blocks import Block, text_blocks

FILTER_BITS = 27
_TASK_BYTES = 32 << 20
_KEY_BYTES, _TAG_BYTES = 5, 4


def passes(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of the keys are set."""
    bit = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return flags[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def _bytes_of(x: np.ndarray, n: int) -> np.ndarray:
    return x.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :n]


def _numbers(raw: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(raw), 8), np.uint8)
    whole[:, : raw.shape[1]] = raw
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def shared_keys(texts: DataFrame, find: Callable[[Block], tuple[np.ndarray, np.ndarray]], expected: int, block_bytes: int, tagged: bool = True) -> np.ndarray:
    """A bitmap of the keys that occur with different tags.

    ``find`` gives the keys of a block of texts and their tags; ``texts`` has the
    text in its second column. Without ``tagged``, tags are only compared within
    a block and differ between blocks, so they needn't travel. ``expected`` is
    the rough number of keys; it sets how many tasks compare them.
    """
    width = _KEY_BYTES + _TAG_BYTES * tagged
    power = min(max(6, int(np.ceil(np.log2(max(expected * width / _TASK_BYTES, 1))))), FILTER_BITS - 3)
    shift = np.uint64(64 - power)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), block_bytes):
                keys, tags = find(block)
                order = np.lexsort((tags, keys))
                keys, tags = keys[order], tags[order]
                keep = np.ones(len(keys), bool)
                keep[1:] = (keys[1:] != keys[:-1]) | (tags[1:] != tags[:-1])
                keys, tags = keys[keep], tags[keep]
                cuts = np.searchsorted(keys >> shift, np.arange((1 << power) + 1, dtype=np.uint64))
                raw = _bytes_of(keys << np.uint64(power), _KEY_BYTES)
                if tagged:
                    raw = np.concatenate([raw, _bytes_of(tags, _TAG_BYTES)], axis=1)
                full = np.flatnonzero(cuts[1:] > cuts[:-1])
                rows = [raw[cuts[k] : cuts[k + 1]].tobytes() for k in full]
                yield pa.record_batch([pa.array(full.astype(np.int32)), pa.array(rows, pa.binary())], ["bucket", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(bucket, []).append(keys)
        for bucket, parts in found.items():
            raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
            keys = _numbers(raw[:, :_KEY_BYTES])
            if tagged:
                tags = _numbers(raw[:, _KEY_BYTES:])
                order = np.lexsort((tags, keys))
                keys, tags = keys[order], tags[order]
                shared = keys[1:][(keys[1:] == keys[:-1]) & (tags[1:] != tags[:-1])]
            else:
                keys = np.sort(keys)
                shared = keys[1:][keys[1:] == keys[:-1]]
            flags = np.zeros(1 << (FILTER_BITS - power), bool)
            flags[(shared >> np.uint64(64 - FILTER_BITS + power)).astype(np.int64)] = True
            yield pa.record_batch([pa.array([bucket], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()])], ["bucket", "bits"])

    rows = texts.mapInArrow(emit, "bucket int, keys binary").repartition(1 << power, "bucket").mapInArrow(compare, "bucket int, bits binary").collect()
    out = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for r in rows:
        out[r["bucket"] * len(r["bits"]) :][: len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return out
