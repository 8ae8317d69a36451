"""Removal of repeated and nearly repeated lines with deletion neighbourhoods.

Two lines are near copies if one edit turns one into the other: a character
replaced, added or taken away. Such lines become equal when the right character
is deleted, so every line emits its deletion variants as hashed keys and equal
keys meet in a join. A variant also tells which place was deleted: with equal
places the lines differ by one replacement, and a variant that equals a whole
line differs from it by one addition, so no other pair passes.

Most lines have no near copy at all. They are left out first: a line is cut into
a few parts, and the edit lies within one of them, so a near copy agrees on all
the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellframe.llm.blocks import BLOCK_BYTES, Block, PrefixHashes, mix, text_blocks
from dwellframe.llm.filters import passes, shared_keys

#: Shorter lines are compared as they are: one edit would change their meaning.
NEAR_CHARS = 20
PARTS = 4
#: Where most lines have near copies, their variants take a hundred times the memory of the text.
_VARIANT_BLOCK = BLOCK_BYTES // 8


class Lines:
    """The lines of a block of texts as code points, without white space at their ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        self.codes = codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        breaks = np.flatnonzero(codes == 10)
        # Each text has a line more than it has line feeds, and empty texts have one empty line.
        owner = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(chars, breaks, "right") - 1])
        begins = np.concatenate([chars[:-1], breaks + 1])
        order = np.lexsort((begins, owner))
        self.text, begins = owner[order], begins[order]
        last = np.r_[self.text[1:] != self.text[:-1], True] if len(self.text) else np.zeros(0, bool)
        ends = np.where(last, chars[self.text + 1], np.r_[begins[1:] - 1, 0])
        first = np.searchsorted(self.text, np.arange(len(bounds) - 1))
        self.number = np.arange(len(self.text)) - first[self.text]
        solid = np.flatnonzero(codes > 32)
        low, high = np.searchsorted(solid, begins), np.searchsorted(solid, ends)
        full = high > low
        self.text, self.number = self.text[full], self.number[full]
        self.begins, self.ends = solid[low[full]], solid[high[full] - 1] + 1
        self.prefix = PrefixHashes(codes)
        self.hashes = self.prefix.of(self.begins, self.ends)

    def part_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of long lines without one part: (line, key, begin and end of the part).

        A line is cut as for its own length and as for one character less, so
        that it meets both lines of equal length and longer ones.
        """
        long = np.flatnonzero(self.ends - self.begins >= NEAR_CHARS)
        b, e = self.begins[long], self.ends[long]
        out = []
        for less in (0, 1):
            n = e - b - less
            for k in range(PARTS):
                left, right = b + n * k // PARTS, e - (n - n * (k + 1) // PARTS)
                key = mix(self.prefix.of(b, left) * np.uint64(31) + self.prefix.of(right, e) + (n * PARTS + k).astype(np.uint64))
                out.append((long, key, left, right))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def variants(self, line: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line without one character of the given stretch: (line, hash, place of the character)."""
        n = ends - begins
        at = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
        line = np.repeat(line, n)
        b, e, p = self.begins[line], self.ends[line], self.prefix
        rest = (p.sums[at] - p.sums[b]) + (p.sums[e] - p.sums[at + 1]) * p.down[1]
        return line, mix(rest * p.down[b]), at - b


def _lines(docs: DataFrame, key: str, emit, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), _VARIANT_BLOCK):
                lines = Lines(block.data, block.bounds)
                ids = batch.column(0).take(pa.array(lines.text + block.first))
                yield from emit(lines, ids)

    return docs.select(key, "text").where(f"{key} IS NOT NULL AND text IS NOT NULL").mapInArrow(run, schema)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _parts_of_lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    lines = Lines(block.data, block.bounds)
    line, keys, _, _ = lines.part_keys()
    return keys, lines.hashes[line]


def repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The lines to remove: ``key``, ``line`` (from 0) and ``near``.

    A line goes if an equal or nearly equal one stands earlier, in a document
    with a smaller ``key`` or further up in the same one. ``near`` tells that
    no equal line stands earlier. Blank lines stay, as do null texts and rows
    without a key; lines under 20 characters have no near copies.
    """

    def all_lines(lines: Lines, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([ids, pa.array(lines.number.astype(np.int32)), _signed(lines.hashes)], [key, "line", "hash"])

    kind = docs.schema[key].dataType.simpleString()
    lines = _lines(docs, key, all_lines, f"{key} {kind}, line int, hash long")
    first = lines.groupBy("hash").agg(F.min(F.struct(key, "line")).alias("first"))

    texts = docs.select(key, "text").where(f"{key} IS NOT NULL AND text IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Lines are a few hundred characters long, and each has two keys for every part.
    parts_of_many = shared_keys(texts, _parts_of_lines, total // 50, BLOCK_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast(parts_of_many)

    def near_lines(lines: Lines, ids: pa.Array) -> Iterator[pa.RecordBatch]:
        line, keys, begins, ends = lines.part_keys()
        hit = passes(shared.value, keys)
        whole = np.unique(line[hit])
        owner, variant, place = lines.variants(line[hit], begins[hit], ends[hit])
        owner, variant = np.concatenate([whole, owner]), np.concatenate([lines.hashes[whole], variant])
        place = np.concatenate([np.full(len(whole), -1), place])
        _, once = np.unique(mix(variant + (place + 2).astype(np.uint64)) ^ lines.hashes[owner], return_index=True)
        owner, variant, place = owner[once], variant[once], place[once]
        columns = [_signed(variant), pa.array(place.astype(np.int32)), _signed(lines.hashes[owner]), ids.take(pa.array(owner)), pa.array(lines.number[owner].astype(np.int32))]
        yield pa.record_batch(columns, ["variant", "place", "hash", key, "line"])

    order = F.struct(key, "line")
    variants = (
        _lines(docs, key, near_lines, f"variant long, place int, hash long, {key} {kind}, line int")
        .groupBy("variant", "place", "hash")
        .agg(F.min(order).alias("own"))
    )
    # At most one line for each character that can stand in the deleted place shares a variant.
    same, any_place = Window.partitionBy("variant", "place"), Window.partitionBy("variant")
    near = (
        variants.withColumn("replaced", F.min("own").over(same))
        .withColumn("added", F.min(F.when(F.col("place") == -1, F.col("own"))).over(any_place))
        .withColumn("taken", F.min("own").over(any_place))
        .where((F.least("replaced", "added") < F.col("own")) | (F.col("place") == -1) & (F.col("taken") < F.col("own")))
        .select("hash")
        .distinct()
        .withColumn("near", F.lit(True))
    )
    found = first.join(near, "hash", "left")
    return (
        lines.join(found, "hash")
        .withColumn("again", F.struct(key, "line") != F.col("first"))
        .where(F.col("again") | F.col("near"))
        .select(key, "line", (~F.col("again")).alias("near"))
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without repeated lines, and ``n_lines_removed``.

    ``key`` is unique. A text that loses lines keeps the others as they were; a
    null text stays null. Other columns pass through; one that is already named
    ``n_lines_removed`` is replaced.
    """
    docs = docs.drop("n_lines_removed")
    gone = repeated_lines(docs, key).groupBy(key).agg(F.sort_array(F.collect_list("line")).alias("__gone"))
    # Both lists are in order, so the kept stretches lie between neighbours of the removed lines.
    lines = F.split("text", "\n")
    edges = F.concat(F.array(F.lit(-1)), "__gone"), F.concat("__gone", F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(*edges, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    return (
        docs.join(gone, key, "left")
        .withColumn("text", F.when(F.col("__gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_lines_removed", F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")))
        .drop("__gone")
    )
