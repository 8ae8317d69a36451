"""Benchmark decontamination by templates.

Numbers, units and names in a text become typed placeholders. A document that
holds most of the five-word windows of a benchmark item has its template; it
counts as a leak if the placeholders also stand for the same things throughout,
so that an item with other numbers or names is found too. A capital at the start
of a sentence may begin a name or any other word, so both readings are looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.blocks import PrefixHashes, shingles, text_blocks, words

WINDOW = 5
SIMILARITY = 0.8
#: Windows of benchmark items that are sent to the executors at once, 24 bytes each.
_WINDOWS_AT_ONCE = 1_000_000
_FILTER_BITS = 22

UNITS = (
    "mm cm m km inch inches feet foot yard yards mile miles g kg mg gram grams kilogram kilograms ton tons pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)


class Template(NamedTuple):
    words: np.ndarray  # hashes, or the number of a placeholder
    values: np.ndarray  # hashes of what stood there
    bounds: np.ndarray
    openers: np.ndarray  # whether a word may be a name but for its place at the start of a sentence


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return words(data, np.array([0, len(data)])).hashes


_UNIT_HASHES = np.sort(_hashes(" ".join(UNITS)))


def templates(data: np.ndarray, bounds: np.ndarray) -> Template:
    """Words in lower case without marks at their edges; words of marks only are left out."""
    capital = (data >= 65) & (data <= 90)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    lower = data + 32 * (capital | latin).astype(np.uint8)
    digit = (data >= 48) & (data <= 57)
    letter = (lower >= 97) & (lower <= 122) | (data >= 128)
    w = words(data, bounds)
    places = np.flatnonzero(digit | letter)
    if not len(places):
        return Template(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), np.zeros(0, bool))
    low, high = np.searchsorted(places, w.begins), np.searchsorted(places, w.ends)
    full = high > low
    begins, ends = places[low[full]], places[high[full] - 1] + 1
    kept = np.concatenate([[0], np.cumsum(full)])[w.bounds]
    values = PrefixHashes(lower).of(begins, ends)
    letters = np.concatenate([[0], np.cumsum(letter)])
    number = letters[ends] == letters[begins]
    # A sentence begins at the start of a text and after a word that ends in a full stop or the like.
    stops = np.isin(data[w.ends - 1], np.frombuffer(b".!?:", np.uint8))[full]
    opening = np.ones(len(begins), bool)
    opening[1:] = stops[:-1]
    opening[kept[:-1][kept[:-1] < len(begins)]] = True
    line = np.flatnonzero(data == 10)
    opening[1:] |= np.searchsorted(line, begins[1:]) > np.searchsorted(line, begins[:-1])
    # The lead byte of a capital outside of ASCII tells nothing by itself.
    first_capital = capital[begins] | latin[np.minimum(begins + 1, len(data) - 1)] & (data[begins] == 0xC3)
    after_number = np.zeros(len(begins), bool)
    after_number[1:] = number[:-1]
    after_number[kept[:-1][kept[:-1] < len(begins)]] = False
    unit = after_number & (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, values), len(UNITS) - 1)] == values)
    out = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(first_capital & ~opening, _NAME, values)))
    return Template(out, values, kept, first_capital & opening & ~number & ~unit)


def template_windows(t: Template) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows under each reading of their sentence openers, the window of each, and the texts' bounds among windows.

    The windows as they stand come first, then those with openers read as names.
    """
    plain, at = shingles(t.words, t.bounds, WINDOW)
    first = np.arange(len(plain)) + np.repeat(t.bounds[:-1] - at[:-1], np.diff(at))
    seen = np.concatenate([[0], np.cumsum(t.openers)])
    some = np.flatnonzero(seen[first + WINDOW] > seen[first]) if len(plain) else np.zeros(0, np.int64)
    inside = first[some][:, None] + np.arange(WINDOW)
    openers = t.openers[inside] @ (1 << np.arange(WINDOW)) if len(some) else some
    hashes, index = [plain], [np.arange(len(plain))]
    for names in range(1, 1 << WINDOW):
        own = np.flatnonzero(openers & names == names)
        if len(own):
            read = np.where(names >> np.arange(WINDOW) & 1 > 0, _NAME, t.words[inside[own]])
            hashes.append(shingles(read.reshape(-1), np.arange(len(own) + 1) * WINDOW, WINDOW)[0])
            index.append(some[own])
    return np.concatenate(hashes), np.concatenate(index), at


class Benchmark:
    """The template windows of a bounded number of items."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.templates: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        windows, owner, place, plain = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for block in text_blocks(texts):
            t = templates(block.data, block.bounds)
            self.templates += [(t.words[a:b], t.values[a:b], t.openers[a:b]) for a, b in zip(t.bounds, t.bounds[1:], strict=False)]
            hashes, index, at = template_windows(t)
            item = np.searchsorted(at, index, "right") - 1
            windows.append(hashes)
            owner.append(block.first + item)
            place.append(index - at[item])
            plain.append(np.arange(len(hashes)) < at[-1])
        order = np.argsort(np.concatenate(windows), kind="stable")
        self.windows, self.owner, self.place, self.plain = (np.concatenate(x)[order] for x in (windows, owner, place, plain))
        self.sizes = np.bincount(self.owner[self.plain], minlength=len(ids))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.windows >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float, bool]]:
        """(text, item, share of the item's windows, whether all values are the item's) for each leak."""
        t = templates(data, bounds)
        windows, index, at = template_windows(t)
        maybe = np.flatnonzero(self.filter[windows >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.windows, windows[maybe], side) for side in ("left", "right"))
        n = high - low
        if not n.sum():
            return []
        found = np.repeat(maybe, n)
        entry = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        plain = self.plain[entry] & (found < at[-1])
        found = index[found]
        text = np.searchsorted(at, found, "right") - 1
        item, place = self.owner[entry], self.place[entry]
        begin = t.bounds[text] + found - at[text] - place  # where the item would begin
        order = np.lexsort((~plain, place, begin, item, text))
        # A window that matches under several readings counts once, as it stands if it can.
        rows = np.stack([text, item, begin, place])[:, order]
        once = np.r_[True, (np.diff(rows) != 0).any(axis=0)]
        (text, item, begin, place), plain = rows[:, once], plain[order][once]
        new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0)])
        out = []
        for a, b in zip(new, np.r_[new[1:], len(text)], strict=True):
            for taken in (np.arange(a, b), a + np.flatnonzero(plain[a:b])):
                share = len(np.unique(place[taken])) / self.sizes[item[a]]
                if share < SIMILARITY:
                    break
                same = self._consistent(t, int(item[a]), place[taken], begin[taken])
                if same is not None:
                    out.append((int(text[a]), int(item[a]), float(share), same))
                    break
        return out

    def _consistent(self, t: Template, item: int, place: np.ndarray, begin: np.ndarray) -> bool | None:
        """None unless each placeholder value of the item stands for one value in the text."""
        kinds, values, openers = self.templates[item]
        starts, runs = np.unique(begin, return_counts=True)
        start = starts[runs.argmax()]  # of several copies, the fullest
        slots = np.unique(place[begin == start][:, None] + np.arange(WINDOW))
        renamed = openers[slots] & (values[slots] != t.values[start + slots])
        slots = slots[(kinds[slots] <= _NAME) | renamed]
        kinds = np.where(openers, _NAME, kinds)
        pairs = set(zip(kinds[slots].tolist(), values[slots].tolist(), t.values[start + slots].tolist(), strict=True))
        if len({p[:2] for p in pairs}) < len(pairs):
            return None
        return all(p[1] == p[2] for p in pairs)


def _benchmarks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of bounded size, however many items it has."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = -(-total // _WINDOWS_AT_ONCE)
    for k in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).toArrow().combine_chunks()
        yield Benchmark(own["item_id"].combine_chunks(), own["text"].combine_chunks())


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """A row for each document and benchmark item that it holds.

    Columns: ``key``, ``item_id``, ``share`` of the item's windows found (0.8 at
    least) and ``same_values``, false where numbers, units or names were changed.
    Items of fewer than five words have no window and are never found; null and
    empty texts hold nothing. A repeated row is reported as often as it occurs.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(key, "text")
    schema = rows.select(key).schema
    schema = schema.add("item_id", benchmark.schema["item_id"].dataType).add("share", "double").add("same_values", "boolean")

    def part(shared) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    found = shared.value.leaks(block.data, block.bounds)
                    if found:
                        text, item, share, same = zip(*found, strict=True)
                        ids = batch.column(0).take(pa.array(np.array(text) + block.first))
                        yield pa.record_batch([ids, shared.value.ids.take(pa.array(item)), pa.array(share), pa.array(same)], schema.names)

        return rows.mapInArrow(find, schema)

    parts = [part(sc.broadcast(b)) for b in _benchmarks(benchmark)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    place = docs.columns.index("text")
    for b in _benchmarks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(b)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for block in text_blocks(batch.column(place)):
                    clean[[block.first + x[0] for x in shared.value.leaks(block.data, block.bounds)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
