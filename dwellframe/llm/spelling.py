"""Spelling variants: frequent words that differ by a single code point.

Two words with one inserted, deleted or replaced code point have a common prefix
and a common suffix that together are one shorter than the longer word. One of the
two is then at least half as long, so words are filed under both of their halves.
Words of a file are laid out as matrices of code points and compared block by
block. A file with many words is cut into tiles, each a pair of blocks, so no task
has more than one tile's words in memory, however common a half is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellframe.llm.groups import changes, whole_groups

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: Words of a block, on average.
BLOCK = 512
_TILE = ["longest", "side", "half", "low", "high"]


def count_words(texts: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """``word`` and its number ``n`` of occurrences; only A to Z are lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text), upper, upper.lower()), F.lit(f"({letters})"))
    return texts.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _half(longest: Column) -> Column:
    return F.ceil((longest - 1) / 2).cast("int")


def _code_points(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of words padded at the end, and at the start, and the words' lengths."""
    texts = words.to_pylist()
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    left, right = np.zeros((2, len(texts), width), np.uint32)
    place = np.arange(width)
    left[place < size[:, None]] = points
    right[place >= width - size[:, None]] = points
    return left, right[:, ::-1], size


def _common(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Equal code points from the start, for every row with every column word."""
    same = np.ones((len(rows), len(columns)), bool)
    total = np.zeros(same.shape, np.int32)
    for a, b in zip(rows.T, columns.T, strict=True):
        same &= a[:, None] == b
        if not same.any():
            break
        total += same
    return total


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a tile, its near words there: how many, and the most frequent."""
    for table in whole_groups(batches, _TILE):
        starts = np.append(changes(table, _TILE), table.num_rows)
        length, block = (np.asarray(table.column(c)) for c in ("length", "block"))
        words, n = table.column("word").combine_chunks(), np.asarray(table.column("n"))
        longest, low, high = (np.asarray(table.column(c)) for c in ("longest", "low", "high"))
        prefix = np.asarray(table.column("side")) == 0
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for a, b in zip(starts, starts[1:], strict=False):
            top = int(longest[a])
            long = np.flatnonzero(length[a:b] == top)
            if b - a < 2 or not len(long):
                continue
            left, right, _ = _code_points(words[a:b], top)
            head, tail = _common(left[long], left), _common(right[long], right)
            near = head + tail >= top - 1
            near[np.arange(len(long)), long] = False
            # A pair with both halves in common is counted under its first.
            if not prefix[a]:
                near &= head < -(-(top - 1) // 2)
            if low[a] != high[a]:
                near &= block[a:b][long][:, None] != block[a:b]
            short = np.flatnonzero(length[a:b] < top)
            for own, pairs, others in ((long, near, np.arange(b - a)), (short, near[:, short].T, long)):
                counts = pairs.sum(1)
                hit = counts > 0
                # Rows are sorted, so the first near word is the one to prefer.
                if hit.any():
                    found.append((own[hit] + a, counts[hit], others[pairs[hit].argmax(1)] + a))
        if found:
            own, counts, best = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [words.take(pa.array(own)), pa.array(counts), pa.array(n[best]), words.take(pa.array(best))]
            yield pa.record_batch(columns, ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near`` and its most frequent near word ``form`` with ``form_n``.

    Takes distinct ``word`` with their ``n``; words without a near word are left out.
    Of equally frequent near words the first in code-point order is the form.
    """
    length = F.char_length("word")
    sized = words.where("word != ''").select("word", "n", length.alias("length"))
    filed = sized.select("*", F.explode(F.array(F.col("length"), F.col("length") + 1)).alias("longest"))
    half = _half(F.col("longest"))
    halves = F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").substr(F.lit(1), half).alias("half")),
        F.struct(F.lit(1).alias("side"), F.expr("right(word, longest - int(ceil((longest - 1) / 2)))").alias("half")),
    )
    filed = filed.select("word", "n", "length", "longest", F.explode(halves).alias("f")).select("word", "n", "length", "longest", "f.*")
    files = filed.groupBy("longest", "side", "half").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("size"))
    filed = filed.join(files.where("size > 1").drop("size"), ["longest", "side", "half"])
    own = filed.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    tiled = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiled = tiled.select(
        "word", "n", "length", "longest", "side", "half", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    ordered = tiled.repartition(*_TILE).sortWithinPartitions(*_TILE, F.desc("n"), "word")
    found = ordered.mapInArrow(_compare_tiles, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("minus"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.minus")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the last ``root`` that is reached by going from ``word`` to ``form`` again and again.

    Every round doubles the steps taken. Forms must not lead back to a word.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.drop("moved")
        if further.where("moved").isEmpty():
            return reached


def spelling_variants(texts: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, block: int = BLOCK) -> DataFrame:
    """Frequent words of all texts, each with the more usual spelling it may stand for.

    Gives ``word``, ``form``, ``root``, its count ``n``, ``n_near`` (frequent words
    that are one code point away) and ``form_n``. The form is the most frequent near
    word if that is at least twice as frequent as the word, else null; the root is
    where following forms ends. Null and empty texts have no words, texts of any
    length are read whole, and repeated rows count each time. An empty table gives
    an empty result.
    """
    words = count_words(texts, text).where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)).checkpoint()
    near = near_words(words, block)
    usual = F.col("form_n") >= 2 * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    known = known.checkpoint()
    roots = follow_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
