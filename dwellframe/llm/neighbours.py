"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A table cuts a few Gaussian projections of each vector into slots of equal width;
the slots together name a bucket. A query visits buckets around its own in order
of the estimated chance that a neighbour was perturbed into them, until a given
share of that chance is covered and enough vectors are met. The candidates of all tables are reranked by
their exact inner products.

Vectors get one more coordinate that makes them equally long. Queries are scaled
to the same length and have zero there, which turns the largest inner product
into the smallest distance, however long the vectors are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 3
#: Vectors that are compared with their queries at once.
_GROUP = 8192
_erf = np.vectorize(math.erf, otypes=[float])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten()
    return np.asarray(values, np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class ProbeIndex:
    """Projections of every table, its occupied buckets, and how vectors are grouped."""

    def __init__(self, sample: np.ndarray, longest: float, tables: int, k: int, covered: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest, self.covered, self.tables, self.k = longest, covered, tables, k
        self.lines = rng.normal(size=(tables, sample.shape[1] + 1, PROJECTIONS))
        self.shifts = rng.uniform(size=(tables, PROJECTIONS))
        products = self.aim(sample) @ self.lift(sample).T
        np.fill_diagonal(products, -1)
        near = np.sort(products, axis=1)[:, -min(k, len(sample) - 1) :] if len(sample) > 1 else np.ones((1, 1))
        #: Distance at which a neighbour is expected.
        self.reach = max(math.sqrt(max(2 - 2 * float(np.median(near[:, 0])), 0)), 1e-3)
        self.groups: list[dict[int, tuple[int, int]]] = []
        self.held: list[np.ndarray] = []

    def lift(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))])

    def aim(self, x: np.ndarray) -> np.ndarray:
        """Queries of length one, in the space of the lifted vectors."""
        return np.column_stack([x / np.sqrt((x * x).sum(axis=1, keepdims=True)), np.zeros(len(x))])

    def slots(self, lifted: np.ndarray, table: int) -> np.ndarray:
        return lifted @ self.lines[table] + self.shifts[table]

    def buckets(self, x: np.ndarray, table: int) -> np.ndarray:
        cells = np.clip(np.floor(self.slots(self.lift(x), table)), -64, 63).astype(np.int64) + 64
        return cells @ (128 ** np.arange(PROJECTIONS))

    def arrange(self, counts: list[tuple[int, int, int]]) -> None:
        """Put neighbouring buckets into groups of like size; a large bucket spans several."""
        for table in range(self.tables):
            found, group, held = {}, 0, 0
            buckets = sorted((b, n) for t, b, n in counts if t == table)
            for bucket, n in buckets:
                parts = -(-n // _GROUP)
                if held and held + n > _GROUP:
                    group, held = group + 1, 0
                found[bucket] = (group, parts)
                if parts > 1:
                    group, held = group + parts, 0
                else:
                    held += n
            self.groups.append(found)
            self.held.append(np.array([n for _, n in buckets], np.int64))

    def probes(self, x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Occupied buckets, and for each query whether it visits them."""
        buckets = np.fromiter(self.groups[table], np.int64, len(self.groups[table]))
        cells = buckets[:, None] // 128 ** np.arange(PROJECTIONS) % 128 - 64
        low = cells[None] - self.slots(self.aim(x), table)[:, None]
        scale = self.reach * math.sqrt(2)
        chance = ((_erf((low + 1) / scale) - _erf(low / scale)) / 2).prod(axis=2)
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, 1)
        before = np.cumsum(ranked, axis=1) - ranked
        # The query itself may be among the vectors met.
        held = self.held[table][order]
        few = np.cumsum(held, axis=1) - held <= self.k
        visited = np.zeros(chance.shape, bool)
        np.put_along_axis(visited, order, few | (before < self.covered * ranked.sum(axis=1, keepdims=True)), 1)
        return buckets, visited


def _rank(queries: np.ndarray, ids: np.ndarray, x: np.ndarray, own: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best allowed vectors of each query; ties go to the smaller id."""
    products = queries @ x.T
    for q in range(len(queries)):
        at = np.flatnonzero(allowed[q] & (ids != own[q]))
        if len(at) > k:
            # A product of two matrices may round equal vectors differently, so near ties stay in.
            p = products[q, at]
            at = at[p >= np.partition(p, -k)[-k] - 1e-9 * max(1.0, float(np.abs(p).max()))]
        exact = np.einsum("ij,j->i", x[at], queries[q])
        order = np.lexsort((ids[at], -exact))[:k]
        yield q, ids[at][order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, covered: float = 0.93, sample: int = 2000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k nearest vectors found.

    Both tables have ``vec_id`` and ``embedding``; ids are unique. A query's own
    id is no candidate; a query gets k rows, or all candidates if there are
    fewer. Ties go to the smaller id. Null and zero vectors, those with a null or non-finite
    component, and those whose length isn't the usual one take no part. The
    distance scale is fitted on about ``sample`` vectors; all are indexed.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.where(F.col("vec_id").isNotNull() & fine).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))

    pool = usable(vectors)
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    sizes = pool.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], schema)
    usual = max(sizes, key=lambda r: (r["n"], r["width"]))
    pool = pool.where(F.size("x") == usual["width"])
    # Of equal vectors, only the first k and one more can be among any query's k nearest.
    copies = Window.partitionBy(F.xxhash64("x"), "x").orderBy("vec_id")
    pool = pool.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    drawn = pool.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_003)) < sample / usual["n"] * 1_000_003).select("x").toArrow()
    if drawn.num_rows < 2:
        drawn = pool.select("x").limit(sample).toArrow()
    index = ProbeIndex(_matrix(drawn["x"].combine_chunks()), usual["longest"] * (1 + 1e-9), tables, k, covered)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            for table in range(tables if len(x) else 0):
                yield pa.record_batch([pa.array(np.full(len(x), table, np.int32)), pa.array(index.buckets(x, table)), *batch.columns], ["table", "bucket", "vec_id", "x"])

    filed = pool.mapInArrow(file, "table int, bucket long, vec_id long, x array<double>")
    # The slots bound the number of buckets: equally long vectors fill a few of them on each line.
    index.arrange([tuple(r) for r in filed.groupBy("table", "bucket").count().collect()])
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.groups[t][b] for t, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            first, parts = np.array(found, np.int64).reshape(-1, 2).T
            group = first + np.asarray(batch.column(2)) % parts
            yield pa.record_batch([batch.column(0), pa.array(group.astype(np.int32)), *batch.columns[1:]], ["table", "group", "bucket", "vec_id", "x"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                x = _matrix(batch.column(1))
                for table in range(tables):
                    buckets, visited = shared.value.probes(x, table)
                    spans = np.array([shared.value.groups[table][b] for b in buckets.tolist()], np.int64)
                    which, groups, probes = [], [], []
                    for q in range(len(x)):
                        seen = np.flatnonzero(visited[q])
                        wanted: dict[int, list[int]] = {}
                        for b, (first, parts) in zip(buckets[seen].tolist(), spans[seen].tolist(), strict=True):
                            for g in range(first, first + parts):
                                wanted.setdefault(g, []).append(b)
                        which += [q] * len(wanted)
                        groups += wanted
                        probes += wanted.values()
                    columns = [pa.array([table] * len(which), pa.int32()), pa.array(groups, pa.int32()), pa.array(probes, pa.list_(pa.int64()))]
                    taken = batch.take(pa.array(which, pa.int64()))
                    yield pa.record_batch([*columns, *taken.columns], ["table", "group", "buckets", "query_id", "q"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            ids, x = np.asarray(left["vec_id"]), _matrix(left["x"].combine_chunks())
            kinds, bucket = np.unique(np.asarray(left["bucket"]), return_inverse=True)
            for at in range(0, right.num_rows, 256):
                part = right.slice(at, 256).combine_chunks()
                own, probes = np.asarray(part["query_id"]), part["buckets"].combine_chunks()
                wanted = np.zeros((len(own), len(kinds)), bool)
                wanted[np.repeat(np.arange(len(own)), np.diff(np.asarray(probes.offsets))), np.searchsorted(kinds, np.asarray(probes.flatten()))] = True
                for q, found, score in _rank(_matrix(part["q"].combine_chunks()), ids, x, own, wanted[:, bucket], k):
                    out.append((int(own[q]), found, score))
        names = ["query_id", "vec_ids", "scores"]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else ((), (), ()), kinds, strict=True)], names)

    asked = usable(queries).where(F.size("x") == usual["width"]).mapInArrow(ask, "table int, group int, buckets array<long>, query_id long, q array<double>")
    placed = filed.mapInArrow(place, "table int, group int, bucket long, vec_id long, x array<double>")
    best = (
        placed.groupBy("table", "group")
        .cogroup(asked.groupBy("table", "group"))
        .applyInArrow(compare, "query_id long, vec_ids array<long>, scores array<double>")
        .select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("found"))
        .groupBy("query_id", F.col("found.vec_ids").alias("vec_id"))
        .agg(F.max("found.scores").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
