"""A quality classifier: regularised quadratic discriminant analysis.

A text is described by a few statistics of its characters and words. Each class
is a normal distribution over them, with a covariance shrunk towards its
diagonal; the score is the posterior of the good class, from the difference of
the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dwellframe.llm.blocks import per_text, shingles, text_blocks, words

#: Least score of a text that is worth keeping.
ACCEPT = 0.3
STATISTICS = (
    "words",
    "upper",
    "marks",
    "bars",
    "digits",
    "marked_words",
    "word_length",
    "repeats_next",
    "repeated_words",
    "repeated_triples",
    "stops",
)


def _repeated(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of a text's hashes equal an earlier one of the same text."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((hashes >> np.uint64(24)) | owner << np.uint64(40))
    again = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(again.astype(np.int64), minlength=len(bounds) - 1)


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text; an empty text has all zeros."""
    w = words(data, bounds)
    size, n = np.maximum(np.diff(bounds), 1), np.diff(w.bounds)
    many = np.maximum(n, 1)
    lower = (data >= 97) & (data <= 122)
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    stop = (data == 46) | (data == 44)
    mark = (data > 32) & (data < 127) & ~lower & ~upper & ~digit & ~stop
    letters = np.maximum(per_text(lower, bounds) + per_text(upper, bounds), 1)
    same = np.zeros(len(w.hashes), bool)
    same[1:] = w.hashes[1:] == w.hashes[:-1]
    same[w.bounds[:-1][n > 0]] = False
    triples, triple_bounds = shingles(w.hashes, w.bounds, 3)
    shares = [
        per_text(upper, bounds) / letters,
        per_text(mark, bounds) / size,
        per_text(data == 124, bounds) / size,
        per_text(digit, bounds) / size,
        per_text(mark[w.ends - 1], w.bounds) / many,
        None,
        per_text(same, w.bounds) / many,
        _repeated(w.hashes, w.bounds) / many,
        _repeated(triples, triple_bounds) / np.maximum(np.diff(triple_bounds), 1),
        per_text(stop, bounds) / size,
    ]
    shares[5] = np.log1p(per_text(w.ends - w.begins, w.bounds) / many)
    out = [np.log1p(n)] + [x if k == 5 else np.sqrt(x) for k, x in enumerate(shares)]
    return np.stack(out, axis=1)


class Discriminant:
    """Two normal classes with shrunk covariances and their cached Cholesky factors.

    With examples of one class only, or none, nothing tells texts apart: every
    score is then the share of good examples, or 0.5.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, shrinkage: float = 0.02):
        self.classes = []
        self.share = float(y.mean()) if len(y) else 0.5
        if self.share in (0, 1) or not len(y):
            return
        self.middle, self.scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
        z = (x - self.middle) / self.scale
        for label in (0, 1):
            own = z[y == label]
            spread = np.atleast_2d(np.cov(own, rowvar=False, bias=True))
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 0.01 * np.eye(len(spread))
            root = np.linalg.cholesky(spread)
            self.classes.append((own.mean(axis=0), np.linalg.inv(root), np.log(np.diag(root)).sum(), np.log(len(own) / len(z))))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if not self.classes:
            return np.full(len(x), self.share)
        z = (x - self.middle) / self.scale
        logs = [prior - size - 0.5 * (((z - mean) @ root.T) ** 2).sum(axis=1) for mean, root, size, prior in self.classes]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = 20_000) -> Discriminant:
    """Learn from the labelled texts of ``docs``.

    ``labels`` has ``key`` and ``quality`` (0 or 1); rows with a null in either
    are left out. The fit uses a bounded sample of about ``sample`` labelled
    rows, chosen by a hash of the key.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("quality").isin(0, 1)).select(key, F.col("quality").cast("int").alias("quality"))
    share = sample / max(known.count(), 1)
    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) < share * 1_000_003)
    rows = docs.select(key, "text").join(F.broadcast(picked), key).select("quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                x = text_statistics(block.data, block.bounds)
                yield pa.record_batch([batch.column(0)[block.first : block.first + len(x)], pa.array(list(x), pa.list_(pa.float64()))], ["quality", "x"])

    found = rows.mapInArrow(describe, "quality int, x array<double>").toArrow()
    x = np.asarray(found["x"].combine_chunks().flatten()).reshape(-1, len(STATISTICS))
    return Discriminant(x, np.asarray(found["quality"]))


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability that a text is good.

    Null counts as empty text; an empty text gets the score of its statistics,
    which are all zero. Equal texts get equal scores, and texts of any
    length are read whole. A column that is already
    named ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text_statistics(b.data, b.bounds)) for b in text_blocks(batch.column(place))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))
