"""Operators against hand-worked values and brute-force numpy/pandas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from dwellframe.operators import features as FE
from dwellframe.operators import impute as I
from dwellframe.operators import outliers as O
from dwellframe.operators import quantiles
from dwellframe.operators import stats as S
from dwellframe.operators.quantiles import column_modes, exact_quantiles, order_statistic, quantile_values


def test_exact_quantiles_match_numpy_with_refinement(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(0, 2, 3000), np.full(500, 7.0)])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    # A tiny cap forces several narrowing passes.
    got = exact_quantiles(df, "v", probs, group_cols=["g"], bins=8, cap=20).collect()
    for r in got:
        want = np.quantile(vals[groups == r["g"]], r["prob"])
        assert math.isclose(r["value"], want, rel_tol=1e-12), (r, want)
    assert order_statistic(df, "v", 10, bins=4, cap=5) == np.sort(vals)[10]


def test_quantiles_never_gather_a_group_in_one_task(spark, monkeypatch):
    plans = []

    def seen(step):
        def call(*args, **kw):
            found = step(*args, **kw)
            plans.append(found._jdf.queryExecution().sparkPlan().toString())
            return found

        return call

    monkeypatch.setattr(quantiles, "_refine", seen(quantiles._refine))
    monkeypatch.setattr(quantiles, "_pick", seen(quantiles._pick))
    df = spark.range(1000).selectExpr("cast(id AS double) AS v")
    assert quantile_values(df, "v", [0.5], bins=8, cap=20) == [499.5]
    assert order_statistic(df, "v", 7, bins=8, cap=20) == 7.0
    # A join by group would sort all values of a group in one place.
    assert len(plans) > 2 and not any("SortMergeJoin" in p for p in plans)


def test_modes_ties_to_smallest(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 1.0), ("a", 1.0), ("b", 2.0), (None, None)], "c string, x double")
    assert column_modes(df, ["c", "x"]) == {"c": "a", "x": 1.0}
    filled = I.impute_mode(df, ["c"]).collect()
    assert [r.c for r in filled].count("a") == 3


def test_forward_fill_with_a_busy_timestamp(spark):
    rng = np.random.default_rng(2)
    # A third of the rows have the same first key, and some rows are equal in both.
    rows = [(int(t), i // 2 * 2, None if rng.random() < 0.7 else f"v{i // 2}") for i, t in enumerate(np.where(np.arange(600) % 3, np.arange(600) // 6, 40))]
    rows = [(t, i, v if i % 4 else None) for t, i, v in rows]
    df = spark.createDataFrame(rows, "t long, i long, v string").dropDuplicates(["t", "i"]).repartition(5)
    kept = sorted((r.t, r.i, r.v) for r in df.select("t", "i", F.coalesce("v", F.lit("")).alias("v")).collect())
    want, last = [], None
    for t, i, v in kept:
        last = v or last
        want.append((t, i, last))
    out = I.forward_fill(df, "v", ["t", "i"], "f")
    assert [(r.t, r.i, r.f) for r in out.orderBy("t", "i").collect()] == want
    assert out.columns == ["t", "i", "v", "f"]


def test_forward_fill_of_equal_keys_and_no_rows(spark):
    df = spark.createDataFrame([(1, None)] + [(2, 5.0)] * 300 + [(3, None)], "k long, v double")
    assert sorted((r.k, r.v) for r in I.forward_fill(df.where("k != 1"), "v", ["k"]).collect()) == [(2, 5.0)] * 300 + [(3, 5.0)]
    assert [r.v for r in I.forward_fill(df, "v", ["k"]).where("k = 1").collect()] == [None]
    assert I.forward_fill(df.limit(0), "v", ["k"]).count() == 0


def test_frequency_table(spark):
    df = spark.createDataFrame([("b", 1), ("b", 2), ("a", 3), ("a", 4), (None, 5), (None, 6), ("c", 7), ("d", 8)], "x string, y int")
    out = S.frequency_table(df, ["x", "y"], top=3)
    assert [tuple(r) for r in out.where("column = 'x'").orderBy("rank").collect()] == [("x", "a", 2, 25.0, 1, 4), ("x", "b", 2, 25.0, 2, 4), ("x", None, 2, 25.0, 3, 4)]
    assert [(r.value, r.cardinality) for r in out.where("column = 'y'").orderBy("rank").collect()] == [("1", 8), ("2", 8), ("3", 8)]
    assert S.frequency_table(df.limit(0), ["x"]).count() == 0


def test_iqr_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    out = sorted((r.x for r in O.outliers_iqr(df, ["x"]).collect()), key=lambda v: (v is None, v))
    assert out == [1.0, 2.0, 2.0, 3.0, None]


def test_cross_check_area(spark):
    rows = [(700.0, 2.6, 0.04), (6.5, 2.6, 0.04), (70.0, None, 0.04), (70.0, 2.6, 0.0)]
    df = spark.createDataFrame(rows, "a double, p double, u double")
    out = I.cross_check_area(df, "a", "p", "u", 10.0).collect()
    assert [round(r.a, 9) for r in out] == [65.0, 6.5, 70.0, 70.0]
    assert [r.repaired for r in out] == [True, False, False, False]


def test_generic_demo(spark):
    rows = [(25.0, 50000, "Hanoi"), (30.0, 60000, "HCMC"), (None, 55000, "Danang"), (35.0, 58000, None),
            (100.0, 1500000, "Hanoi")]
    df = spark.createDataFrame(rows, "age double, salary bigint, city string")
    df = I.impute_mean(df, ["age"])
    df = I.impute_mode(df, ["city"])
    assert sorted(r.age for r in df.collect()) == [25.0, 30.0, 35.0, 47.5, 100.0]
    df = O.outliers_iqr(df, ["salary"])
    assert df.count() == 4
    mm = FE.scale_minmax(df, ["age", "salary"]).collect()
    assert sorted(round(r.salary, 9) for r in mm) == [0.0, 0.5, 0.8, 1.0]
    enc = FE.OneHotEncoder.fit(df, ["city"]).transform(df, as_map="d").collect()
    assert set(enc[0].d) == {"city_HCMC", "city_Hanoi"}


def test_shape_and_tests(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "x double")
    prof = S.numeric_profile(df, ["x"]).first()
    assert math.isclose(prof.skewness, 1.360893, rel_tol=1e-6)
    assert math.isclose(prof.kurtosis, 0.068037, rel_tol=1e-5)
    assert prof.median == 2.0 and prof.mode == 2.0
    g = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 2.0), ("b", 3.0), ("b", 4.0), ("c", 6.0), ("c", 7.0), ("c", 8.0)],
        "g string, y double",
    )
    a = S.anova_oneway(g, ["g"], "y").first()
    assert math.isclose(a.f, 21.0) and a.df_between == 2 and a.df_within == 6
    assert math.isclose(a.p, 1 / 512, rel_tol=1e-9)
    w = spark.createDataFrame([("x", 4.0), ("x", 6.0), ("y", 1.0), ("y", 3.0)], "g string, v double")
    t = S.welch_ttest(w, "g", "v", "x", "y").first()
    assert math.isclose(t.t, 3 / math.sqrt(2)) and math.isclose(t.df, 2.0)
    assert math.isclose(t.p, 0.083975, rel_tol=1e-4)


def test_histogram_and_density(spark):
    vals = [float(v) for v in range(100)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = S.histogram(df, "x", 30).collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 100
    d = S.density_curve(df, "x", 200).collect()
    s = np.std(vals, ddof=1)
    hh = s * 100 ** (-0.2)
    g = d[57].x
    want = np.mean(np.exp(-0.5 * ((g - np.array(vals)) / hh) ** 2)) / (hh * math.sqrt(2 * math.pi))
    assert math.isclose(d[57].density, want, rel_tol=1e-9)


def test_vif_against_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    x[:, 2] = x[:, 0] + 0.3 * rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    got = {r.feature: r.vif for r in S.vif(df, ["a", "b", "c"]).collect()}
    r = np.corrcoef(x, rowvar=False)
    inv = np.linalg.inv(r)
    for i, c in enumerate("abc"):
        assert math.isclose(got[c], inv[i, i], rel_tol=1e-9)


def test_quantile_values_whole_table(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    assert quantile_values(df, "x", [0.25, 0.5]) == [1.75, 2.5]
