"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte is coded
in the longest context that has seen it; each shorter step costs an escape, and
what the longer context had seen is excluded below. The language whose frozen
statistics give a text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.blocks import per_text, text_blocks

ORDER = 3
UNKNOWN = "und"
_SLOT_BITS = 22


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each byte with the three before it; before a text lie line feeds."""
    d = data.astype(np.uint32)
    before = [np.full(len(d), 10, np.uint32) for _ in range(ORDER)]
    for k, b in enumerate(before, 1):
        b[k:] = d[:-k]
        for j in range(k):
            at = bounds[:-1] + j
            b[at[at < bounds[1:]]] = 10
    return before[2] << 24 | before[1] << 16 | before[0] << 8 | d


class ContextTree:
    """Frozen counts of one language, from counts of four-byte strings."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.levels = []
        higher = None
        for k in range(ORDER, -1, -1):
            own, at = np.unique(codes & np.uint32((1 << 8 * (k + 1)) - 1), return_inverse=True)
            n = np.bincount(at, counts, len(own))
            contexts, where = np.unique(own >> 8, return_inverse=True)
            level = {
                "codes": own,
                "counts": n,
                "contexts": contexts,
                "total": np.bincount(where, n, len(contexts)),
                "kinds": np.bincount(where, minlength=len(contexts)).astype(float),
            }
            if higher is not None:
                # What the longer context has seen is left out after an escape from it.
                seen = n[np.searchsorted(own, higher["codes"] & np.uint32((1 << 8 * (k + 1)) - 1))]
                higher["below"] = np.bincount(np.searchsorted(higher["contexts"], higher["codes"] >> 8), seen, len(higher["contexts"]))
            self.levels.append(level)
            higher = level
        higher["below"] = np.zeros(1)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Exact code length of the last byte of each code after the other three."""
        cost = np.zeros(len(codes))
        todo = np.arange(len(codes))
        gone, gone_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for k, level in zip(range(ORDER, -1, -1), self.levels, strict=True):
            own = codes[todo] & np.uint32((1 << 8 * (k + 1)) - 1)
            c = np.minimum(np.searchsorted(level["contexts"], own >> 8), len(level["contexts"]) - 1)
            known = level["contexts"][c] == own >> 8
            g = np.minimum(np.searchsorted(level["codes"], own), len(level["codes"]) - 1)
            hit = known & (level["codes"][g] == own)
            total = level["total"][c] - gone[todo]
            kinds = level["kinds"][c] - gone_kinds[todo]
            whole = np.where(known, total + kinds, 1)
            cost[todo[hit]] += np.log2(whole[hit] / level["counts"][g[hit]])
            escapes = known & ~hit & (kinds > 0)
            cost[todo[escapes]] += np.log2(whole[escapes] / kinds[escapes])
            gone[todo] = np.where(known, level["below"][c], 0)
            gone_kinds[todo] = np.where(known, level["kinds"][c], 0)
            todo = todo[~hit]
        cost[todo] += np.log2(np.maximum(256 - gone_kinds[todo], 1))
        return cost


class LanguageModel:
    """Context trees of all languages, compiled into one table of code lengths."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.langs = sorted(counts)
        self.trees = [ContextTree(*counts[x]) for x in self.langs]
        codes = np.unique(np.concatenate([counts[x][0] for x in self.langs]))
        slots = self._slot(codes)
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint32)
        self.rows = np.zeros(1 << _SLOT_BITS, np.int32)
        self.keys[slots], self.rows[slots] = codes, np.arange(len(codes))
        self.keys[0], self.rows[0] = codes[0], 0
        self.table = np.stack([t.bits(codes) for t in self.trees]).astype(np.float32)

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS)

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text under each language."""
        codes = grams(data, bounds)
        slots = self._slot(codes)
        rows = self.rows[slots]
        rare = np.flatnonzero(self.keys[slots] != codes)
        if len(rare):
            kinds, at = np.unique(codes[rare], return_inverse=True)
        out = np.zeros((len(bounds) - 1, len(self.langs)))
        for k, tree in enumerate(self.trees):
            bits = self.table[k][rows]
            if len(rare):
                bits[rare] = tree.bits(kinds)[at]
            out[:, k] = per_text(bits.astype(np.float64), bounds)
        return out


def fit_language_model(docs: DataFrame, sample_docs: int = 1500) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null teach nothing.

    The sample is bounded: about ``sample_docs`` texts of each language, chosen
    by a hash of the text, so the model and the counts on the driver stay small
    whatever the size of the table. Where there is nothing to learn from, the
    model knows no language but ``und``.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel({UNKNOWN: (np.zeros(1, np.uint32), np.ones(1))})
    share = F.lit(0.0)
    for lang, n in sorted(sizes.items()):
        share = F.when(F.col("lang") == lang, F.lit(sample_docs / n)).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.asarray(batch.column(0).to_pylist(), object)
            for block in text_blocks(batch.column(1)):
                codes = grams(block.data, block.bounds)
                own = np.repeat(langs[block.first : block.first + len(block.bounds) - 1], np.diff(block.bounds))
                for lang in set(own):
                    c, n = np.unique(codes[own == lang], return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(c)), pa.array(c.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    found = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = np.asarray(found["lang"].to_pylist(), object)
    codes, counts = np.asarray(found["gram"]).astype(np.uint32), np.asarray(found["n"]).astype(float)
    return LanguageModel({x: (codes[langs == x], counts[langs == x]) for x in set(langs)})


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``bits_per_byte`` for every row.

    ``score`` is the winner's share of the probability that the codes imply. A
    null text, or one without a letter, is ``und`` with score 0; ties go to the
    first language in alphabetical order. Texts of any length are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("speaks"), "text")
    schema = rows.select(key).schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.asarray(m.langs, object)
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                n = len(block.bounds) - 1
                bits = m.code_lengths(block.data, block.bounds)
                best = bits.argmin(axis=1)
                least = bits[np.arange(n), best]
                share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                speaks = np.asarray(batch.column(1)[block.first : block.first + n].to_pylist(), bool) & (names[best] != UNKNOWN)
                yield pa.record_batch(
                    [
                        batch.column(0)[block.first : block.first + n],
                        pa.array(np.where(speaks, names[best], UNKNOWN), pa.string()),
                        pa.array(np.where(speaks, share, 0.0)),
                        pa.array(least / np.maximum(np.diff(block.bounds), 1)),
                    ],
                    [key, "lang_pred", "score", "bits_per_byte"],
                )

    return rows.mapInArrow(score, schema)
