"""Column operators, fills by identity, trend lines and column quality on hand-worked rows."""

import math

import pytest

from dwellframe.operators import columns as C
from dwellframe.operators import impute as I
from dwellframe.operators import stats as S


def test_drop_rename_and_select(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "a int, b string, `c d` double")
    assert C.drop_columns(df, ["b", "absent"]).columns == ["a", "c d"]
    swapped = C.rename_columns(df, {"a": "b", "b": "a", "absent": "z"})
    assert swapped.columns == ["b", "a", "c d"] and tuple(swapped.first()) == (1, "x", 2.5)
    assert C.select_by_type(df, "numeric").columns == ["a", "c d"]
    assert C.select_by_type(df, "text").columns == ["b"]
    with pytest.raises(ValueError):
        C.select_by_type(df, "dates")


def test_trim_and_nullify(spark):
    df = spark.createDataFrame([("  x y\t", float("inf"), 1), (None, float("nan"), 2), ("", 3.0, 3)], "` name ` string, v double, n int")
    trimmed = C.trim_strings(df)
    assert trimmed.columns == ["name", "v", "n"]
    got = C.nullify_nonfinite(trimmed).orderBy("n").collect()
    assert [tuple(r) for r in got] == [("x y", None, 1), (None, None, 2), ("", 3.0, 3)]


def test_range_filter_counts_what_it_removes(spark):
    df = spark.createDataFrame([(v,) for v in (29.9, 30.0, 110.0, 110.1, None)], "v double")
    out = C.range_filter_with_count(df, "v", 30, 110).orderBy("v").collect()
    assert [tuple(r) for r in out] == [(30.0, 3), (110.0, 3)]


def test_fill_by_identity(spark):
    rows = [(6.0, None, None, 60.0), (6.0, 0.05, None, None), (6.0, None, 70.0, None), (6.0, 0.1, 61.0, 50.0)]
    df = spark.createDataFrame(rows, "p double, u double, a double, e double")
    got = sorted((round(r.u, 9), round(r.a, 9)) for r in I.impute_by_identity(df, "p", "u", "a", "e").collect())
    assert got == [(0.05, 120.0), (0.1, 60.0), (0.1, 61.0)]


def test_trend_line(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (4.0, 4.0, 5.0), (None, 9.0, 5.0)], "x double, y double, c double")
    line, flat = S.trend_line(df, ["x", "c"], "y").collect()
    # Sums of squares 5 and 5, of products 4: slope 0.8, and 1.8 is left over two degrees of freedom.
    assert line.n == 4 and math.isclose(line.slope, 0.8) and math.isclose(line.intercept, 0.5)
    assert math.isclose(line.r2, 0.64) and math.isclose(line.slope_se, math.sqrt(1.8 / 2 / 5))
    assert (flat.feature, flat.slope) == ("c", None)


def test_column_quality(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, "z"), (4, "b", None)], "i int, s string, t string")
    got = [(r["column"], r["missing_pct"], r["distinct"], r["data_type"], r["rank"]) for r in S.column_quality(df).orderBy("rank").collect()]
    assert got == [("t", 75.0, 1, "string", 1), ("s", 25.0, 2, "string", 2), ("i", 0.0, 4, "int", 3)]
