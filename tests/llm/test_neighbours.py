import numpy as np

from dwellframe.llm.neighbours import nearest_neighbours


def _exact(rows, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 16}
    out = {}
    for i, q in good.items():
        if i % 20 == 0:
            ranked = sorted((-float(np.einsum("i,i->", q, v)), j) for j, v in good.items() if j != i)
            out[i] = [(j, -s) for s, j in ranked[:k]]
    return out


def test_recall_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 16))
    rows = [(i, (middle[i % 6] + rng.normal(size=16)).astype(np.float32).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(5000, 5060)]  # more copies than a query returns
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] + [1.0] * 15), (9060, [None] + [1.0] * 15), (9080, [1.0]), (9100, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = _exact(rows, 10)
    assert got.keys() == want.keys()
    assert all(len(x) == 10 and x == sorted(x, key=lambda p: (-p[1], p[0])) for x in got.values())
    recall = np.mean([len({p[0] for p in got[q]} & {p[0] for p in want[q]}) / 10 for q in want])
    assert recall >= 0.9
    assert [p[0] for p in got[5000]] == [p[0] for p in want[5000]]
    assert {7, 5001} < {p[0] for p in got[5000]}


def test_recall_with_unequal_lengths(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 16))
    x *= np.where(rng.random(3000) < 0.1, 3, 1)[:, None] / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    want = _exact(rows, 10)
    assert np.mean([len(got.get(q, set()) & {p[0] for p in want[q]}) / 10 for q in want]) >= 0.9


def test_every_query_gets_k_neighbours(spark):
    rng = np.random.default_rng(6)
    # Two tight groups of 15 on opposite sides: a query must go over to the other one.
    x = np.where(np.arange(30) % 2, 1.0, -1.0)[:, None] * np.ones(8) + 0.01 * rng.normal(size=(30, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    for k, want in ((20, 20), (40, 29)):
        found = nearest_neighbours(vectors, vectors, k=k).groupBy("query_id").count().collect()
        assert [r["count"] for r in found] == [want] * 30


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], schema)
    assert [tuple(r) for r in nearest_neighbours(two, two).collect() if r[0] == 0] == [(0, 1, 1, 0.5)]
    none = spark.createDataFrame([], schema)
    assert nearest_neighbours(none, none).count() == 0
