"""Removal of words in passages that stand earlier in the corpus.

Every window of ``WINDOW`` words is judged. Windows in a row that share their least
five-word gram travel together, as one packed string, to the bucket of that gram.
Equal windows have equal grams and so meet in one bucket, where sorting them shows
which come first.

A gram that very many strings share would fill its bucket. Such grams are counted
first and come last in the order of grams: a window then only goes by one if it has
no other, that is if all of it lies in text that is repeated that often. Of equal
strings in a block of text only the first travels, as the others surely come later.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.blocks import Block, PrefixHashes, Words, mix, shingles, text_blocks
from dwellframe.llm.groups import changes, whole_groups

WINDOW = 20
GRAM = 5
_GRAMS = WINDOW - GRAM + 1  # grams in a window
_BLOCK = 4 << 20
#: Text that one bucket takes, and how much of it is sorted at once; hashing needs forty times as much memory.
_TASK_BYTES = 32 << 20
_PIECE_BYTES = 2 << 20
_WORD = re.compile(rb"[^ \t-\r]+")
#: A gram is frequent if more strings than this have it, or a larger share of all than that.
FREQUENT = 100_000
_SHARE = 1e-6
#: Bits of the table that tells which grams occur more than once.
_BITS, _CHUNK = 27, 32_768


class Runs(NamedTuple):
    """Windows in a row with the same least gram; places are words of the block."""

    gram: np.ndarray
    first: np.ndarray
    last: np.ndarray  # first word of the last window


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are stretches without a blank and the characters 9 to 13."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins = np.flatnonzero(solid & (cut[:-1] | ~np.append(False, solid[:-1])))
    ends = np.flatnonzero(solid & (cut[1:] | ~np.append(solid[1:], False))) + 1
    return Words(PrefixHashes(data).of(begins, ends), begins, ends, np.searchsorted(begins, bounds))


def window_runs(w: Words, frequent: np.ndarray) -> Runs:
    """All windows of all texts, as runs. ``frequent`` grams, sorted, come after all others."""
    grams, at = shingles(w.hashes, w.bounds, GRAM)
    n = len(grams) - _GRAMS + 1
    if n <= 0:
        return Runs(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    rank = grams >> np.uint64(1)
    if len(frequent):
        known = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
        rank |= known.astype(np.uint64) << np.uint64(63)
    # The low bits hold the place, so of equal grams the first is the least.
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    least = rank & ~low | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < _GRAMS:
        step = min(width, _GRAMS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & low).astype(np.int64)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = owner[:n] == owner[_GRAMS - 1 :]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[1:n] != owner[: n - 1]))
    start = np.flatnonzero(inside & new)
    stop = np.append(new[1:], True)
    # Windows that would reach into the next text end a run too.
    stop[:-1] |= ~inside[1:]
    stop = np.flatnonzero(inside & stop)
    shift = (w.bounds[:-1] - at[:-1])[owner[start]]
    return Runs(grams[place[start]], start + shift, stop + shift)


def _strings(block: Block, w: Words, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the packed string of each run begins and ends, and its fingerprint."""
    begins, ends = w.begins[runs.first], w.ends[runs.last + WINDOW - 1]
    return begins, ends, PrefixHashes(block.data).of(begins, ends)


def _firsts(hashes: np.ndarray) -> np.ndarray:
    """Whether each value stands for the first time."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first


def _count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` with the number of strings that travel under it and of places that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK):
                w = split_words(block.data, block.bounds)
                runs = window_runs(w, none)
                first = _firsts(_strings(block, w, runs)[2])
                grams, own = np.unique(runs.gram, return_inverse=True)
                counts = np.bincount(own, first, len(grams)).astype(np.int64), np.bincount(own, minlength=len(grams))
                yield pa.record_batch([pa.array(grams.view(np.int64)), *map(pa.array, counts)], ["gram", "strings", "places"])

    found = texts.mapInArrow(count, "gram long, strings long, places long")
    return found.groupBy("gram").agg(F.sum("strings").alias("strings"), F.sum("places").alias("places"))


def _bit_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _BITS)).astype(np.int64)


def _repeated(grams: DataFrame) -> np.ndarray:
    """A bit for each gram with more than one place; others may share it."""
    bit = grams.where("places > 1").select(F.shiftrightunsigned("gram", 64 - _BITS).alias("bit"))
    chunks = bit.groupBy(F.floor(F.col("bit") / _CHUNK).alias("chunk")).agg(F.bitmap_construct_agg(F.col("bit") % _CHUNK).alias("bits")).collect()
    out = np.zeros(1 << _BITS >> 3, np.uint8)
    for r in chunks:
        out[r["chunk"] * _CHUNK // 8 :][: _CHUNK // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _likely_runs(w: Words, frequent: np.ndarray, bits: np.ndarray) -> Runs:
    """Runs with a window that may stand elsewhere, as its least gram does."""
    runs = window_runs(w, np.zeros(0, np.uint64))
    bit = _bit_of(runs.gram)
    hit = bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
    if len(frequent):
        # The grams were counted in their plain order, so that order also tells which windows are likely.
        likely = np.zeros(len(w.begins) + 1, np.int64)
        np.add.at(likely, runs.first[hit], 1)
        np.add.at(likely, runs.last[hit] + 1, -1)
        before = np.append(0, np.cumsum(np.cumsum(likely)))
        runs = window_runs(w, frequent)
        hit = before[runs.last + 1] > before[runs.first]
    return Runs(*(x[hit] for x in runs))


def _pieces(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Stretches of an array, one after another."""
    sizes = ends - begins
    to = np.cumsum(sizes)
    return data[np.arange(to[-1] if len(to) else 0) + np.repeat(begins - to + sizes, sizes)]


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


_STRINGS = "bucket int, gram array<long>, doc array<long>, word array<int>, size array<int>, text binary, bytes int"


def repeated_windows(docs: DataFrame, key: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """``key``, ``begin`` and ``end`` in words of stretches whose windows all stand earlier.

    Stretches may overlap. Windows are told apart by 128-bit fingerprints.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), "text")
    grams = _count_grams(texts).checkpoint()
    total = grams.agg(F.sum("strings"), F.sum(F.when(F.col("places") > 1, F.col("strings")))).first()
    limit = max(frequent, int((total[0] or 0) * _SHARE))  # so at most a million are frequent
    many = np.array([r[0] for r in grams.where(F.col("strings") > limit).select("gram").collect()], np.int64).view(np.uint64)
    shared = spark.sparkContext.broadcast((np.sort(many), _repeated(grams)))
    # A string has about 28 words, or 170 bytes.
    buckets = max(16, -(-(total[1] or 0) * 170 // _TASK_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per block and bucket with its strings, and one with those that are repeated within the block."""
        codec = pa.Codec("zstd")
        frequent, bits = shared.value
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for block in text_blocks(batch.column(1), _BLOCK):
                w = split_words(block.data, block.bounds)
                runs = _likely_runs(w, frequent, bits)
                begins, ends, hashes = _strings(block, w, runs)
                owner = np.searchsorted(w.bounds, runs.first, "right") - 1
                doc, word = ids[block.first + owner], runs.first - w.bounds[owner]
                # The first is the one of the least document, wherever that stands in the block.
                order = np.lexsort((word, doc))
                first = np.empty(len(order), bool)
                first[order] = _firsts(hashes[order])
                late = np.flatnonzero(~first)
                bucket = (mix(runs.gram) % np.uint64(buckets)).astype(np.int64)
                one = np.flatnonzero(first)
                one = one[np.argsort(bucket[one], kind="stable")]
                cuts = np.append(np.flatnonzero(np.append(True, bucket[one][1:] != bucket[one][:-1])), len(one)) if len(one) else np.zeros(1, np.int64)
                text = [_pieces(block.data, begins[one[a:b]], ends[one[a:b]]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
                to = [bucket[one[cuts[:-1]]], one, cuts, (ends - begins)[one], text]
                # What is surely repeated can go to any bucket; blocks spread theirs.
                rows = [to, [mix(doc[late[:1]].astype(np.uint64)) % np.uint64(buckets), late, np.array([0, len(late)]), (runs.last - runs.first)[late] + WINDOW, [b""]]] if len(late) else [to]
                for target, which, cuts, size, text in rows:
                    columns = [
                        pa.array(target, pa.int32()), _lists(runs.gram[which].view(np.int64), cuts), _lists(doc[which], cuts), _lists(word[which].astype(np.int32), cuts), _lists(size.astype(np.int32), cuts),
                        pa.array([codec.compress(t, asbytes=True) for t in text], pa.binary()), pa.array(list(map(len, text)), pa.int32()),
                    ]
                    yield pa.record_batch(columns, ["bucket", "gram", "doc", "word", "size", "text", "bytes"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            starts = np.append(changes(table, ["bucket"]), table.num_rows)
            for a, b in zip(starts, starts[1:], strict=False):
                for doc, begin, end in _late_windows(table[a:b]):
                    yield pa.record_batch([pa.array(doc), pa.array(begin), pa.array(end)], [key, "begin", "end"])

    packed = texts.mapInArrow(pack, _STRINGS).repartition(buckets, "bucket").sortWithinPartitions("bucket")
    return packed.mapInArrow(sort, f"{key} long, begin long, end long")


def _late_windows(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document, begin, end) in words of the windows of a bucket that stand earlier."""
    length = np.asarray(rows.column("bytes"))

    def flat(name: str, where: np.ndarray) -> np.ndarray:
        return np.asarray(rows.filter(pa.array(where)).column(name).combine_chunks().flatten()).astype(np.int64)

    if (length == 0).any():
        doc, word, size = (flat(c, length == 0) for c in ("doc", "word", "size"))
        yield doc, word, word + size
    if not length.any():
        return
    gram, doc, word, size = (flat(c, length > 0) for c in ("gram", "doc", "word", "size"))
    parts = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(rows.column("text"), length.tolist(), strict=True) if n]
    data = np.frombuffer(b"".join(parts), np.uint8)
    del parts
    ends = np.cumsum(size)
    order = np.argsort(gram, kind="stable")
    # Strings of a gram stay together; a piece is longer only if one gram's strings are.
    opening = np.append(np.flatnonzero(np.append(True, gram[order][1:] != gram[order][:-1])), len(order))
    to = np.append(0, np.cumsum(size[order]))[opening]
    a = 0
    while a < len(opening) - 1:
        b = max(a + 1, int(np.searchsorted(to, to[a] + _PIECE_BYTES, "right")) - 1)
        own = order[opening[a] : opening[b]]
        yield _compare(_pieces(data, (ends - size)[own], ends[own]), size[own], doc[own], word[own])
        a = b


def _compare(data: np.ndarray, size: np.ndarray, doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that aren't the first of their kind in these strings."""
    w = split_words(data, np.append(0, np.cumsum(size)))
    one, at = shingles(w.hashes, w.bounds, WINDOW)
    two, _ = shingles(mix(w.hashes), w.bounds, WINDOW)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    begin = word[owner] + np.arange(len(owner)) - at[owner]
    order = np.lexsort((begin, doc[owner], two, one))
    late = np.zeros(len(order), bool)
    late[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    # Windows in a row make one stretch.
    place = np.flatnonzero(late)
    new = np.append(True, (np.diff(place) > 1) | (owner[place[1:]] != owner[place[:-1]]))[: len(place)]
    first, last = place[new], place[np.append(new[1:], True)[: len(place)]]
    return doc[owner[first]], begin[first], begin[last] + WINDOW


def remove_repeated_windows(docs: DataFrame, key: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept_sha256`` and the ``kept`` text of every document.

    A word goes if it lies in ``WINDOW`` words in a row that also begin in a document
    of smaller ``key``, or earlier in the same one. Windows are judged on the texts as
    they come. What is kept is joined by blanks.

    ``key`` is a unique integer; rows without one are left out. A null or empty text
    has no words. Texts may be of any length: a text longer than a block is a block
    of its own. Further columns are ignored, and an empty table gives an empty result.
    """
    spans = repeated_windows(docs, key, frequent).groupBy(key).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), "text")
    rows = texts.join(spans, key, "left").select(key, "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                words = _WORD.findall((text.as_py() or "").encode())
                kept = words
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, np.asarray(spans.values.field(0)), 1)
                    np.add.at(gone, np.asarray(spans.values.field(1)), -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                left = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]
                yield pa.record_batch([batch.column(0), *columns], [key, "n_words", "n_removed", "kept_sha256", "kept"])

    return rows.mapInArrow(cut, f"{key} long, n_words long, n_removed long, kept_sha256 string, kept string")
