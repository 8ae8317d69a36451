"""Removal of long passages that an earlier document already has.

Every string of ``MIN_BYTES`` bytes is judged. Which strings can repeat at all is
found first: each is filed under the hash of its least 20-byte part, so equal
strings share a file, and files with a single document drop out. The strings of
a file overlap, and travel as one short segment of text.

The segments of many files together are then indexed by a Burrows-Wheeler
transform. Starting from the intervals of short strings, every interval is extended
backwards by each character before it, breadth first; the first interval to end
at a boundary between two suffixes gives the length of their common prefix, and
lengths come in increasing order. At ``MIN_BYTES`` the search stops: boundaries
that no interval has reached lie within groups of equal strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.blocks import Block, PrefixHashes, mix, text_blocks
from dwellframe.llm.filters import passes, shared_keys

MIN_BYTES = 50
GRAM = 20
_SPAN = MIN_BYTES - GRAM + 1  # grams in a string
_BLOCK = 4 << 20
_STEP = 1 << 15
_LOW = np.uint64(0xFFFF)
#: Bytes of segments that one transform indexes, and of hashes or segments that one task takes.
_INDEX_BYTES = 1 << 20
_TASK_BYTES = 32 << 20


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same least gram: (gram hash, first string, last string)."""
    n = len(data) - MIN_BYTES + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    grams, place = np.empty(n, np.uint64), np.empty(n, np.int64)
    for at in range(0, n, _STEP):  # small enough for the processor's cache
        stop = min(at + _STEP, n)
        p = PrefixHashes(data[at : stop + MIN_BYTES - 1])
        hashes = mix((p.sums[GRAM:] - p.sums[:-GRAM]) * p.down[: len(p.sums) - GRAM])
        # The low bits hold the place, so that of equal grams the first is the least.
        least = hashes & ~_LOW | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width * 2 <= _SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: stop - at], least[_SPAN - width :][: stop - at])
        own = (least & _LOW).astype(np.int64)
        grams[at:stop], place[at:stop] = hashes[own], own + at
    valid = np.zeros(n + 1, np.int32)
    full = np.diff(bounds) >= MIN_BYTES
    np.add.at(valid, bounds[:-1][full], 1)
    np.add.at(valid, bounds[1:][full] - MIN_BYTES + 1, -1)
    valid = np.cumsum(valid[:-1]) > 0
    new = np.ones(n, bool)
    new[1:] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    keep = valid[first]
    first, last = first[keep], last[keep]
    return grams[first], first, last


def equal_strings(text: np.ndarray, depth: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a cyclic text in order, and where groups with ``depth`` equal bytes begin."""
    n = len(text)
    bits = np.uint64(max(n - 1, 1).bit_length())
    place = np.arange(n, dtype=np.uint64)
    key = np.zeros(n, np.uint64)
    width = first = min(5, depth)
    for k in range(width):
        key = key << np.uint64(8) | np.roll(text, -k)
    groups = None
    while True:
        if bits <= 21:
            # A key and its place fit in one number, and numbers sort faster than places by key.
            ordered = np.sort(key << bits | place)
            order = (ordered & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int32)
            ordered >>= bits
        else:
            order = np.argsort(key)
            ordered = key[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        if groups is None:
            groups = np.flatnonzero(new).astype(np.int32)
        if width >= depth:
            break
        dense = np.empty(n, np.uint64)
        dense[order] = np.cumsum(new, dtype=np.uint64) - np.uint64(1)
        key = dense << bits | np.roll(dense, -width)
        width *= 2
    before = text[order - 1]
    by_char = np.argsort(before, kind="stable")
    back = np.empty(n, np.int32)  # where a suffix lies once the character before it is added
    back[by_char] = np.arange(n, dtype=np.int32)
    head = before[by_char]
    change = np.append(head[1:] != head[:-1], True)
    open_ = np.ones(n + 1, bool)  # boundaries whose common prefix isn't known yet
    stamp = np.full(n + 2, -1, np.int32)
    # The first sort gives the intervals of the shortest strings.
    lows, highs = groups, np.append(groups[1:], np.int32(n))
    open_[lows] = open_[n] = False
    for _ in range(first, depth):
        if not len(lows):
            break
        size = highs - lows
        own = np.repeat(np.arange(len(lows), dtype=np.int32), size)
        rows = back[np.arange(len(own), dtype=np.int32) + np.repeat(lows - np.cumsum(size, dtype=np.int32) + size, size)]
        stamp[rows] = own
        ends = np.sort(rows[(stamp[rows + 1] != own) | change[rows]])
        starts = np.sort(rows[(stamp[rows - 1] != own) | change[rows - 1] | (rows == 0)])
        stamp[rows] = -1
        new = open_[ends + 1]
        lows, highs = starts[new], ends[new] + np.int32(1)
        open_[highs] = False
    return order, np.flatnonzero(~open_[:n])


def _first_documents(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every string of the segments, the least document that has it."""
    full = np.arange(len(text)) <= np.repeat(np.cumsum(sizes) - MIN_BYTES, sizes)
    doc = np.where(full, np.repeat(docs, sizes), np.iinfo(np.int64).max)
    order, groups = equal_strings(text)
    least = np.minimum.reduceat(doc[order], groups)
    out = np.empty(len(text), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(groups, len(text))))
    return out[full]


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed string; their bytes are put in planes, which are more alike."""
    head = np.array([len(arrays)] + [x for a in arrays for x in (len(a), a.itemsize)], np.int64)
    body = b"".join([head.tobytes()] + [np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes() for a in arrays])
    return len(body).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(body, asbytes=True)


def _unpack(packed: bytes, kinds: tuple[type, ...]) -> list[np.ndarray]:
    body = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    head = np.frombuffer(body, np.int64, 1 + 2 * len(kinds))
    at, out = head.nbytes, []
    for kind, (n, width) in zip(kinds, head[1:].reshape(-1, 2).tolist(), strict=True):
        planes = np.frombuffer(body, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind))
        at += n * width
    return out


def _gather(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of an array, one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]


def _grams_of_documents(block: Block) -> tuple[np.ndarray, np.ndarray]:
    grams, first, _ = segments(block.data, block.bounds)
    return grams, np.searchsorted(block.bounds, first, "right")


def repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``begin`` and ``end`` in bytes of stretches that an earlier document has.

    Stretches of one document may overlap. Equal texts are no special case: all
    but the first are covered. Rows with a null key or text have none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias(key), "text").where(f"{key} IS NOT NULL AND octet_length(text) >= {MIN_BYTES}")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About every 16th string begins a new segment.
    grams_of_many = shared_keys(texts, _grams_of_documents, total // 16, _BLOCK, tagged=False)
    shared = spark.sparkContext.broadcast(grams_of_many)
    buckets = max(16, -(-total // _TASK_BYTES * 8))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block and bucket, each different segment once, and where it stands."""
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block in text_blocks(batch.column(1), _BLOCK):
                grams, first, last = segments(block.data, block.bounds)
                hit = np.flatnonzero(passes(shared.value, grams))
                first, last = first[hit], last[hit]
                bucket = (mix(grams[hit]) % np.uint64(buckets)).astype(np.int64)
                hashes = PrefixHashes(block.data).of(first, last + MIN_BYTES)
                order = np.lexsort((hashes, bucket))
                bucket, hashes, first, last = bucket[order], hashes[order], first[order], last[order]
                owner = np.searchsorted(block.bounds, first, "right") - 1
                new = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
                cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, np.int64)
                rows = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    one = np.flatnonzero(new[a:b]) + a
                    sizes = last[one] - first[one] + MIN_BYTES
                    doc = ids[owner[a:b] + block.first]
                    base = np.array([doc.min()])
                    content = _gather(block.data, first[one], sizes)
                    counts = np.diff(np.append(one, b)).astype(np.uint32)
                    places = (first[a:b] - block.bounds[owner[a:b]]).astype(np.uint32)
                    rows.append(_pack(base, sizes.astype(np.uint8), counts, (doc - base).astype(np.uint64), places, content))
                yield pa.record_batch([pa.array(bucket[cuts[:-1]].astype(np.int32)), pa.array(rows, pa.binary())], ["bucket", "segments"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(bucket, []).append(packed)
        while found:
            for doc, begin, end in _repeats(found.popitem()[1]):
                yield pa.record_batch([pa.array(doc), pa.array(begin), pa.array(end)], [key, "begin", "end"])

    packed = texts.mapInArrow(emit, "bucket int, segments binary").repartition(buckets, "bucket")
    return packed.mapInArrow(resolve, f"{key} long, begin long, end long")


def _repeats(packed: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, begin, end) of strings that an earlier document has, from the segments of a bucket."""
    parts = [_unpack(p, (np.int64, np.uint8, np.uint32, np.uint64, np.uint32, np.uint8)) for p in packed]
    sizes = np.concatenate([p[1] for p in parts]).astype(np.int64)
    counts = np.concatenate([p[2] for p in parts]).astype(np.int64)
    docs = np.concatenate([p[0] + p[3].astype(np.int64) for p in parts])
    places = np.concatenate([p[4] for p in parts]).astype(np.int64)
    text = np.concatenate([p[5] for p in parts])
    del parts
    ends = np.cumsum(sizes)
    hashes, grams = np.empty(len(ends), np.uint64), np.empty(len(ends), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(text), _INDEX_BYTES)), len(ends)))
    for a, b in zip(cuts, cuts[1:], strict=False):
        start = ends[a] - sizes[a]
        bounds = np.append(start, ends[a:b]) - start
        part = text[start : ends[b - 1]]
        hashes[a:b] = PrefixHashes(part).of(bounds[:-1], bounds[1:])
        grams[a:b] = segments(part, bounds)[0]
    order = np.lexsort((hashes, grams))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    one = order[new]  # each different segment, by its gram
    owner = np.repeat(kind, counts)
    by_kind = np.argsort(owner)
    docs, places, counts = docs[by_kind], places[by_kind], np.bincount(owner, minlength=len(one))
    del owner, by_kind
    starts = np.cumsum(counts) - counts
    least, most = np.minimum.reduceat(docs, starts), np.maximum.reduceat(docs, starts)
    # The bitmap also lets through some files of a single document, which repeat nothing.
    file = np.cumsum(np.r_[True, grams[one][1:] != grams[one][:-1]]) - 1
    opening = np.flatnonzero(np.r_[True, file[1:] != file[:-1]])
    shared = (np.minimum.reduceat(least, opening) < np.maximum.reduceat(most, opening))[file]
    docs, places = (x[np.repeat(shared, counts)] for x in (docs, places))
    one, least, counts, file = one[shared], least[shared], counts[shared], file[shared]
    if not len(one):
        return
    files = np.append(np.flatnonzero(np.r_[True, file[1:] != file[:-1]]), len(one))
    bytes_to = np.append(0, np.cumsum(sizes[one]))
    rows_to = np.append(0, np.cumsum(counts))
    a = 0
    while a < len(one):
        # As many whole files as one index takes; a file alone may be larger.
        b = int(files[max(np.searchsorted(bytes_to[files], bytes_to[a] + _INDEX_BYTES, "right") - 1, np.searchsorted(files, a) + 1)])
        own = sizes[one[a:b]]
        first = _first_documents(_gather(text, (ends - sizes)[one[a:b]], own), own, least[a:b])
        strings = own - MIN_BYTES + 1
        starts = np.cumsum(strings) - strings
        change = np.r_[True, first[1:] != first[:-1]]
        change[starts] = True
        run = np.flatnonzero(change)
        run_end = np.append(run[1:], len(first))
        runs = np.searchsorted(run, np.append(starts, len(first)))
        # Every place of a segment with every run of strings in it.
        many = np.repeat(np.diff(runs), counts[a:b])
        row = np.repeat(np.arange(rows_to[a], rows_to[b]), many)
        which = np.repeat(np.repeat(runs[:-1], counts[a:b]) - np.cumsum(many) + many, many) + np.arange(len(row))
        late = first[run[which]] < docs[row]
        row, which = row[late], which[late]
        shift = places[row] - np.repeat(starts, np.diff(runs))[which]
        yield docs[row], shift + run[which], shift + run_end[which] + MIN_BYTES - 1
        a = b


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    ``key`` is a unique integer. Null counts as empty text. What is left of a
    text may end within a character, so it is given as bytes.
    """
    spans = repeated_passages(docs, key).groupBy(key).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.col(key).cast("long").alias(key), "text").join(spans, key, "left").select(key, "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                raw = (text.as_py() or "").encode()
                left, at, runs = [], 0, 0
                if spans.is_valid:
                    begins, ends = (np.asarray(spans.values.field(k)) for k in (0, 1))
                    order = np.argsort(begins)
                    begins, ends = begins[order], np.maximum.accumulate(ends[order])
                    new = np.r_[True, begins[1:] > ends[:-1]]
                    stops = ends[np.r_[new[1:], True]]
                    for begin, end in zip(begins[new].tolist(), stops.tolist(), strict=True):
                        left.append(raw[at:begin])
                        at, runs = end, runs + 1
                kept = b"".join([*left, raw[at:]])
                out.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=False)]
            if columns:
                yield pa.record_batch([batch.column(0), *columns], [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return rows.mapInArrow(cut, f"{key} long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
