"""Near-duplicate documents by order min-hash.

A text is a row of five-word shingles, each labelled with how often it occurred
before. A sketch takes the two shingles with the least hashes and keeps them in
text order, so texts agree on it if they have the same words in the same order.
Documents that agree on a sketch are compared with the document of their bucket
that agrees with most others: of an original and its altered copies that is the
original, to which all copies are closest. A banded alignment of the shingles
then decides. Copies may lack their original, so the documents of buckets that
still hold several classes are compared by their rarest shingles: near copies
share one of these, while copies of the same original that were altered too much
differ in them, and so aren't compared.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.blocks import mix, per_text, shingles, text_blocks, words

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
_AGREE = 2
#: Least part of the shingles of two near copies that they have in common.
_COMMON = SIMILARITY / (1 + SIMILARITY)
#: Numbers of shingles fall into bands, each this much wider than the one before.
_BAND = 1.05
_COUNTER_BITS = 20
_FILTER_BITS = 27
_CHUNK = 32_768


def labelled_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles with their occurrence numbers mixed in, their bounds, and a hash of all words of each text."""
    w = words(data, bounds)
    hashes, at = shingles(w.hashes, w.bounds, SHINGLE)
    owner = np.repeat(np.arange(len(at) - 1, dtype=np.uint64), np.diff(at))
    keys = hashes ^ mix(owner + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    place = np.arange(len(keys))
    nth = place - np.maximum.accumulate(np.where(same, 0, place)) if len(keys) else place
    labels = np.empty(len(keys), np.uint64)
    labels[order] = nth.astype(np.uint64)
    index = np.arange(len(w.hashes)) - np.repeat(w.bounds[:-1], np.diff(w.bounds))
    whole = per_text(mix(w.hashes + index.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), w.bounds, np.bitwise_xor)
    return mix(hashes + labels), at, whole


def order_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of sketches for each text that has a shingle."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), SKETCHES), np.uint64)
    if not len(starts):
        return out
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    place = np.arange(len(hashes), dtype=np.uint64)
    for k in range(SKETCHES):
        # The low bits hold the place, so a minimum tells where it stands.
        v = mix(hashes ^ np.uint64(0xA24BAED4963EE407 * (k + 1) % (1 << 64))) & ~low | place
        first = np.minimum.reduceat(v, starts) & low
        v[first] = np.uint64(0xFFFFFFFFFFFFFFFF)
        rest = np.minimum.reduceat(v, starts)
        second = np.where(rest == np.uint64(0xFFFFFFFFFFFFFFFF), first, rest & low)
        a, b = hashes[np.minimum(first, second)], hashes[np.maximum(first, second)]
        out[:, k] = mix(a * np.uint64(31) + b + np.uint64(k))
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that an alignment pairs up, as a share of all; 0 if it can't reach the threshold.

    The alignment keeps the order of both texts. The threshold bounds how far
    paired places can lie apart, which is the band.
    """
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b[order], a), len(b) - 1)
    i = np.flatnonzero(b[order][at] == a)
    j = order[at[i]]
    i, j = (x[np.abs(i - j) <= (1 - SIMILARITY) * max(len(a), len(b)) + 1] for x in (i, j))
    total = len(a) + len(b)
    if len(j) < SIMILARITY * (total - len(j)):
        return 0.0
    if (np.diff(j) > 0).all():
        n = len(j)
    else:
        chain: list[int] = []
        for x in j.tolist():
            k = bisect_left(chain, x)
            chain[k : k + 1] = [x]
        n = len(chain)
    return n / (total - n)


def connected(links: DataFrame) -> DataFrame:
    """``a`` and the least member ``root`` of its component, for links ``a`` and ``b`` with ``a`` > ``b``.

    Every round hangs each node's neighbours onto its least one, first the
    larger neighbours and then the smaller, until only stars are left.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 40)))).first())

    edges = links.select("a", "b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return edges.select("a", F.col("b").alias("root"))


def _bitmap(ids: DataFrame) -> np.ndarray:
    """Bits of fixed number for the values of a single column; others may share them."""
    bit = ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(1 << _FILTER_BITS)).alias("bit"))
    chunks = bit.groupBy(F.floor(F.col("bit") / _CHUNK).alias("chunk")).agg(F.bitmap_construct_agg(F.col("bit") % _CHUNK).alias("bits")).collect()
    out = np.zeros(1 << _FILTER_BITS >> 3, np.uint8)
    for r in chunks:
        out[r["chunk"] * _CHUNK // 8 :][: _CHUNK // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def _shingled(texts: DataFrame, ids: DataFrame, describe: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``describe`` makes of ids, shingles and bounds of ``texts``; it may get some that aren't among ``ids``."""
    wanted = texts.sparkSession.sparkContext.broadcast(_bitmap(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = np.asarray(batch.column(2))
            hit = wanted.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0
            batch = batch.filter(pa.array(hit))
            for block in text_blocks(batch.column(1)):
                hashes, at, _ = labelled_shingles(block.data, block.bounds)
                yield describe(batch.column(0)[block.first : block.first + len(at) - 1], hashes, at)

    return texts.withColumn("bit", F.pmod(F.xxhash64("id"), F.lit(1 << _FILTER_BITS))).mapInArrow(run, schema)


def _rarest(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, ``size`` and the ``rare`` shingles of texts, rarest first: one more than a near copy can lack.

    Shingles are counted in a table of fixed size. Those that share a counter
    seem more frequent, which costs time but changes no result, as all texts are
    put in the same order.
    """

    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)

    def count(_: pa.Array, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        slot, n = np.unique(slots(hashes), return_counts=True)
        return pa.record_batch([pa.array(slot), pa.array(n)], ["slot", "n"])

    counts = _shingled(texts, ids, count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = counts.where("n > 1").select(F.col("slot").cast("int").alias("slot"), F.floor(F.log2("n") * 4).cast("short").alias("level")).toArrow()
    levels = np.zeros(1 << _COUNTER_BITS, np.uint8)
    levels[np.asarray(found["slot"])] = np.asarray(found["level"])
    frequency = texts.sparkSession.sparkContext.broadcast(levels)

    def pick(ids: pa.Array, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        size = np.diff(at)
        owner = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((hashes, frequency.value[slots(hashes)], owner))
        length = np.where(size > 0, size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1, 0)
        rare = hashes[order][np.arange(len(hashes)) - at[:-1][owner] < length[owner]]
        offsets = pa.array(np.concatenate([[0], np.cumsum(length)]).astype(np.int32))
        return pa.record_batch([ids, pa.array(size.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(rare.view(np.int64)))], ["id", "size", "rare"])

    return _shingled(texts, ids, pick, "id long, size long, rare array<long>")


def _rare_pairs(texts: DataFrame, classed: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of different classes that may be near copies, for ``classed`` with ``id`` and ``class``.

    No near copy is left out. Where a shingle stands among the rarest of a text
    bounds what it can share with another one, and so the size of that one.
    Members of a shingle's largest class are only paired with those outside of it.
    """
    rare = _rarest(texts, classed.select("id")).join(classed, "id")
    rows = rare.select("id", "class", "size", F.posexplode("rare").alias("place", "shingle")).checkpoint()
    sizes = rows.groupBy("shingle", "class").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("shingle").agg(F.max(F.struct("n", "class")).alias("most"), F.count("*").alias("classes")).where("classes > 1")
    rows = rows.join(mixed.select("shingle", F.col("most.class").alias("main")), "shingle")

    def band(size: F.Column) -> F.Column:
        return F.floor(F.log(size) / F.log(F.lit(_BAND)))

    least = F.col("size") * SIMILARITY - 1e-6
    most = (F.col("size") - F.col("place")) / _COMMON - F.col("size") + 1e-6
    bands = F.explode(F.sequence(band(least), band(most))).alias("band")
    x = rows.where("class != main").where(most >= least).select("shingle", F.struct("id", "class", "size", "place").alias("x"), bands)
    y = rows.select("shingle", F.struct("id", "class", "size", "place").alias("y"), band(F.col("size")).alias("band"), "main")
    shared = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return (
        x.join(y, ["shingle", "band"])
        .where("x.class != y.class AND (y.class = main OR x.id > y.id)")
        .where(shared >= (F.col("x.size") + F.col("y.size")) * _COMMON - 1e-6)
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
        .distinct()
    )


def _aligned(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of ``texts`` that an alignment finds to be near copies."""

    def spell(ids: pa.Array, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        raw = (hashes >> np.uint64(32)).astype(np.uint32)
        spelt = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(raw)])
        return pa.record_batch([ids, spelt], ["id", "shingles"])

    spelt = _shingled(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), spell, "id long, shingles binary")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [aligned_similarity(*(np.frombuffer(s.as_buffer(), np.uint32) for s in pair)) >= SIMILARITY for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(spelt.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(spelt.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(align, "a long, b long")
    )


def _agreeing(x: str, y: str) -> F.Column:
    """Whether enough sketches are equal and the numbers of shingles allow for near copies."""
    same = F.aggregate(F.zip_with(f"{x}.sketches", f"{y}.sketches", lambda a, b: (a == b).cast("int")), F.lit(0), lambda a, n: a + n)
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (F.least(*sizes) >= F.greatest(*sizes) * SIMILARITY) & (same >= _AGREE)


def near_copy_classes(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``class_id``, the least key of the documents that are near copies.

    Near copies share at least 0.8 of their five-word shingles in the same
    order; classes are the components of these links. Texts with the same words
    are copies, whatever white space stands between them. Null texts and those
    without a word are copies of nothing. ``key`` is a unique integer.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                hashes, at, whole = labelled_shingles(block.data, block.bounds)
                size = np.diff(at)
                sketches = pa.array(order_sketches(hashes, at).view(np.int64).reshape(-1))
                offsets = pa.array(np.concatenate([[0], np.cumsum(size > 0) * SKETCHES]).astype(np.int32))
                ids = batch.column(0)[block.first : block.first + len(size)]
                yield pa.record_batch([ids, pa.array(whole.view(np.int64)), pa.array(size.astype(np.int64)), pa.ListArray.from_arrays(offsets, sketches)], ["id", "words", "size", "sketches"])

    found = texts.mapInArrow(sketch, "id long, words long, size long, sketches array<long>").checkpoint()
    own = F.when(F.col("words") == 0, F.xxhash64("id")).otherwise(F.col("words"))
    found = found.withColumn("words", own)
    firsts = found.groupBy("words").agg(F.min("id").alias("first"), F.any_value("size").alias("size"), F.any_value("sketches").alias("sketches"))

    filed = firsts.select(F.struct("first", "size", "sketches").alias("doc"), F.explode("sketches").alias("sketch"))
    buckets = filed.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    members = filed.join(buckets, "sketch").select("sketch", "doc", "n").checkpoint()
    weight = members.groupBy("doc.first").agg(F.sum("n").alias("weight"))
    ranked = members.join(weight, F.col("doc.first") == F.col("first"))
    middle = F.struct("weight", (-F.col("first")).alias("minus"), "doc")
    hubs = ranked.groupBy("sketch").agg(F.max(middle).alias("hub"), F.min("doc").alias("least"))
    pair = F.greatest("doc.first", "hub.first").alias("a"), F.least("doc.first", "hub.first").alias("b")
    pairs = (
        members.join(hubs, "sketch")
        .select("doc", F.explode(F.array("hub.doc", "least")).alias("hub"))
        .where("doc.first != hub.first")
        .where(_agreeing("doc", "hub"))
        .select(*pair)
        .distinct()
        .checkpoint()
    )
    roots = connected(_aligned(texts, pairs))

    classed = members.join(roots, F.col("doc.first") == F.col("a"), "left").select("sketch", F.col("doc.first").alias("id"), F.coalesce("root", "doc.first").alias("class"))
    several = classed.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("sketch")
    unsure = classed.join(several, "sketch", "left_semi").select("id", "class").distinct().checkpoint()
    links = _aligned(texts, _rare_pairs(texts, unsure).checkpoint())
    roots = connected(links.unionAll(roots.select("a", F.col("root").alias("b"))))

    classes = firsts.select("words", "first").join(roots, F.col("first") == F.col("a"), "left").select("words", F.coalesce("root", "first").alias("class_id"))
    return found.select("id", "words").join(classes, "words").select(F.col("id").alias(key), "class_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with the first document of each class; rows without a key stay."""
    copies = near_copy_classes(docs, key).where(F.col(key) != F.col("class_id")).select(key)
    return docs.join(copies, key, "left_anti")
