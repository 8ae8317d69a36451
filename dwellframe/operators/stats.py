"""Table profiles and statistical tests as distributed aggregates.

Every statistic here is one (or a few) ``agg`` over the input, with map-side
partial aggregation, so the cost is a scan plus a tiny shuffle. Many columns
are handled at once by unpivoting them into ``(column, value)`` rows and
grouping by column. Only per-column or per-group summaries ever reach the
driver. p-values come from the regularised incomplete beta function, evaluated
JVM-side through ``reflect`` on Apache Commons Math (shipped with Spark).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.operators.quantiles import column_modes, exact_quantiles

_BETA = "org.apache.commons.math3.special.Beta"


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b) as a double column."""
    args = [v if isinstance(v, Column) else F.lit(float(v)) for v in (x, a, b)]
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), *args).cast("double")


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) ≥ f)."""
    x = d2 / (d2 + d1 * f)
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0), regularized_beta(x, d2 / 2.0, d1 / 2.0))


def t_upper_tail(t: Column, df: Column) -> Column:
    """P(T_df ≥ t), one-sided."""
    half = regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)) * 0.5
    return F.when(t.isNull() | df.isNull(), F.lit(None)).when(t > 0, half).otherwise(1.0 - half)


def _unpivot(df: DataFrame, columns: Sequence[str], value_type: str = "string", keep: Sequence[str] = ()) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast(value_type).alias("value")) for c in columns]
    return df.select(*keep, F.explode(F.array(*entries)).alias("e")).select(*keep, "e.column", "e.value")


# ---------------------------------------------------------------- profiles


def column_quality(df: DataFrame) -> DataFrame:
    """Per column: missing percent, exact distinct non-null count, type name,
    rank by missing percent (descending, then name)."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    total = df.count()
    long = _unpivot(df, df.columns)
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("c"))
    per = counts.groupBy("column").agg(F.count("*").alias("distinct"), F.sum("c").alias("present"))
    names = df.sparkSession.createDataFrame([(c, types[c]) for c in df.columns], "column string, data_type string")
    out = names.join(per, "column", "left").select(
        "column",
        (F.lit(100.0) * (F.lit(total) - F.coalesce(F.col("present"), F.lit(0))) / F.lit(max(total, 1))).alias(
            "missing_pct"
        ),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"),
        "data_type",
    )
    w = Window.orderBy(F.desc("missing_pct"), F.asc("column"))
    return out.withColumn("rank", F.row_number().over(w))


def describe_table(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Numbers: count, mean, sample std, min, exact quartiles, max. Text:
    count, unique, most frequent value (ties to the smallest) and its count."""
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name not in skip]
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in fields if not isinstance(f.dataType, T.NumericType)]
    schema = (
        "column string, count bigint, mean double, std double, min double, p25 double, p50 double, "
        "p75 double, max double, unique bigint, top string, freq bigint"
    )
    parts = []
    if numeric:
        long = _unpivot(df, numeric, "double")
        basic = long.groupBy("column").agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], group_cols=["column"])
        qw = q.groupBy("column").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value"))
        qw = qw.toDF("column", "p25", "p50", "p75")
        num = basic.join(qw, "column", "left").select(
            "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
            F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"),
        )
        parts.append(num)
    if text:
        long = _unpivot(df, text, "string").where(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count("*").alias("c"))
        per = counts.groupBy("column").agg(
            F.sum("c").alias("count"),
            F.count("*").alias("unique"),
            F.min_by(F.struct("value", "c"), F.struct((-F.col("c")).alias("n"), "value")).alias("t"),
        )
        names = spark.createDataFrame([(c,) for c in text], "column string")
        txt = names.join(per, "column", "left").select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
            F.col("t.value").alias("top"),
            F.col("t.c").alias("freq"),
        )
        parts.append(txt)
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frequency_table(df: DataFrame, columns: Sequence[str], top: int = 20) -> DataFrame:
    """Top values per column with counts and percents (null counted as a
    value), ranked by count then value (null last), plus cardinality."""
    counts = _unpivot(df, columns).groupBy("column", "value").agg(F.count("*").alias("count"))
    per = counts.groupBy("column").agg(F.sum("count").alias("rows"), F.count("value").alias("cardinality"))
    # The limit stands right on the rank, so that every task passes on no more than its own top values.
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    percent = F.lit(100.0) * F.col("count") / F.col("rows")
    # ``per`` has one row for each of ``columns``.
    return ranked.join(F.broadcast(per), "column").select("column", "value", "count", percent.alias("percent"), "rank", "cardinality")


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing and zero counts, mean, exact median, mode, sample std, range,
    population skewness (with direction) and excess kurtosis per column."""
    spark = df.sparkSession
    long = _unpivot(df, columns, "double")
    basic = long.groupBy("column").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if(F.col("value") == 0).alias("zeros"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"),
    )
    med = exact_quantiles(long, "value", [0.5], group_cols=["column"]).select("column", F.col("value").alias("median"))
    modes = column_modes(df, list(columns))
    mode_df = spark.createDataFrame([(c, modes.get(c)) for c in columns], "column string, mode double")
    out = basic.join(med, "column", "left").join(mode_df, "column", "left")
    return out.select(
        "column",
        "rows",
        "missing",
        (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
        "zeros",
        (F.lit(100.0) * F.col("zeros") / F.col("rows")).alias("zeros_pct"),
        "mean",
        "median",
        "mode",
        "std",
        "min",
        "max",
        "skewness",
        F.when(F.col("skewness") > 0, F.lit("right")).otherwise(F.lit("left")).alias("skew_direction"),
        "kurtosis",
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept."""
    spark = df.sparkSession
    v = F.col(column).cast("double")
    r = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", *(F.lit(None).cast("double").alias(c) for c in ["lower", "upper"]),
                               F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth
    s·n^(−1/5). One global aggregate with one partial sum per grid point."""
    spark = df.sparkSession
    v = F.col(column).cast("double")
    r = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    n, s, lo, hi = r["n"], r["s"], r["lo"], r["hi"]
    schema = "point int, x double, density double"
    if n is None or n < 2 or s is None or not s > 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    sums = df.where(v.isNotNull()).agg(
        *[F.sum(F.exp(-0.5 * F.pow((F.lit(g) - v) / F.lit(h), 2))).alias(f"d{i}") for i, g in enumerate(grid)]
    ).first()
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    rows = [(i + 1, float(g), float(sums[f"d{i}"]) * norm) for i, g in enumerate(grid)]
    return spark.createDataFrame(rows, schema)


def box_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, exact quartiles, IQR, whiskers (farthest values within
    1.5 IQR), outlier count, and the group's rank by median."""
    data = df.select(group, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(data, "v", [0.25, 0.5, 0.75], group_cols=[group])
    qw = q.groupBy(group).pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value"), F.first("n"))
    qw = qw.toDF(group, "q1", "n", "median", "n2", "q3", "n3").select(group, "n", "q1", "median", "q3")
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = qw.select(group, (F.col("q1") - 1.5 * F.col("iqr")).alias("flo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("fhi"))
    # One row per group: the fence table is as small as the group count.
    joined = data.join(F.broadcast(fences), on=group)
    whisk = joined.groupBy(group).agg(
        F.min(F.when(F.col("v") >= F.col("flo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("fhi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("flo")) | (F.col("v") > F.col("fhi"))).alias("outliers"),
    )
    out = qw.join(whisk, group)
    w = Window.orderBy(F.asc("median"), F.asc(group))
    return out.select(
        group, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        "outliers", F.row_number().over(w).alias("order"),
    )


def shape(df: DataFrame, column: str) -> dict:
    """Population skewness and excess kurtosis of x and of ln(1 + x)."""
    x = F.col(column).cast("double")
    lx = F.when(x > -1, F.log1p(x))
    r = df.agg(
        F.skewness(x).alias("sr"), F.kurtosis(x).alias("kr"), F.skewness(lx).alias("sl"), F.kurtosis(lx).alias("kl")
    ).first()
    return {"skew_raw": r["sr"], "kurt_raw": r["kr"], "skew_log": r["sl"], "kurt_log": r["kl"]}


def _pearson(x: Column, y: Column) -> Column:
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows complete in all columns."""
    spark = df.sparkSession
    data = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop()
    aggs = [F.count("*").alias("__n")]
    for i, a in enumerate(columns):
        aggs.append(F.stddev_samp(a).alias(f"s_{i}"))
        for j, b in enumerate(columns):
            if j > i:
                aggs.append(_pearson(F.col(a), F.col(b)).alias(f"r_{i}_{j}"))
    r = data.agg(*aggs).first()
    n = r["__n"]
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            const = not (r[f"s_{i}"] or 0) > 0 or not (r[f"s_{j}"] or 0) > 0
            if const:
                val = None
            elif i == j:
                val = 1.0
            else:
                val = r[f"r_{min(i, j)}_{max(i, j)}"]
            rows.append((a, b, val, n))
    return spark.createDataFrame(rows, "a string, b string, r double, n bigint")


def vif(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Variance inflation factors with warning levels.

    Each feature's own regression on the others is solved from the k × k
    correlation matrix, so collinear features leave the rest finite.
    """
    spark = df.sparkSession
    corr = {(r["a"], r["b"]): r["r"] for r in correlation_matrix(df, columns).collect()}
    k = len(columns)
    m = np.array([[corr[(a, b)] if corr[(a, b)] is not None else np.nan for b in columns] for a in columns])
    values: list[float | None]
    if np.isnan(m).any():
        values = [None] * k
    else:
        values = []
        for i in range(k):
            others = np.arange(k) != i
            r = m[i, others]
            unexplained = 1 - float(r @ np.linalg.pinv(m[np.ix_(others, others)], rcond=1e-12, hermitian=True) @ r)
            values.append(1 / unexplained if unexplained > 1e-12 else float("inf"))
    rows = [(c, v) for c, v in zip(columns, values)]
    out = spark.createDataFrame(rows, "feature string, vif double")
    level = F.when(F.col("vif") > 10, "severe").when(F.col("vif") > 5, "warn").otherwise("ok")
    w = Window.orderBy(F.desc_nulls_last("vif"), F.asc("feature"))
    return out.select("feature", "vif", level.alias("level"), F.row_number().over(w).alias("rank"))


def target_correlation(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each feature with the target over pairwise-complete rows."""
    spark = df.sparkSession
    y = F.col(target).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.stddev_samp(xm).alias(f"sx{i}"),
            F.stddev_samp(ym).alias(f"sy{i}"),
            F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym)).alias(f"r{i}"),
        ]
    r = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(features):
        const = not (r[f"sx{i}"] or 0) > 0 or not (r[f"sy{i}"] or 0) > 0
        rows.append((f, None if const else r[f"r{i}"], r[f"n{i}"]))
    out = spark.createDataFrame(rows, "feature string, r double, n bigint")
    w = Window.orderBy(F.desc_nulls_last("r"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w))


def trend_line(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares line of the target on each feature, with r² and the
    slope's standard error; null where n < 3 or the feature is constant."""
    spark = df.sparkSession
    y = F.col(target).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
            F.regr_avgx(y, x).alias(f"mx{i}"),
            F.regr_avgy(y, x).alias(f"my{i}"),
        ]
    r = df.agg(*aggs).first()
    rows = []
    for i, f in enumerate(features):
        n, sxx, syy, sxy = r[f"n{i}"], r[f"sxx{i}"], r[f"syy{i}"], r[f"sxy{i}"]
        if n is None or n < 3 or sxx is None or not sxx > 0:
            rows.append((f, n, None, None, None, None))
            continue
        slope = sxy / sxx
        intercept = r[f"my{i}"] - slope * r[f"mx{i}"]
        sse = max(syy - sxy * sxy / sxx, 0.0)
        r2 = 1.0 - sse / syy if syy > 0 else None
        se = math.sqrt(sse / (n - 2) / sxx)
        rows.append((f, n, slope, intercept, r2, se))
    return spark.createDataFrame(
        rows, "feature string, n bigint, slope double, intercept double, r2 double, slope_se double"
    )


def anova_oneway(df: DataFrame, factors: Sequence[str], target: str) -> DataFrame:
    """One-way ANOVA of the target across each factor's levels (null levels
    dropped), F, p and significance tiers; factors with < 2 groups are skipped."""
    long = _unpivot(df.withColumn("__y", F.col(target).cast("double")), factors, "string", keep=["__y"])
    long = long.where(F.col("value").isNotNull() & F.col("__y").isNotNull())
    groups = long.groupBy("column", "value").agg(
        F.count("*").alias("n"), F.avg("__y").alias("m"), (F.var_pop("__y") * F.count("*")).alias("ssw")
    )
    # One row per (factor, level): small, so a window per factor is cheap.
    wf = Window.partitionBy("column")
    groups = groups.withColumns(
        {
            "n_total": F.sum("n").over(wf),
            "levels": F.count("*").over(wf),
            "grand": F.sum(F.col("n") * F.col("m")).over(wf) / F.sum("n").over(wf),
        }
    )
    per = groups.groupBy("column").agg(
        F.first("levels").alias("levels"),
        F.first("n_total").alias("n_total"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("ssb"),
        F.sum("ssw").alias("ssw"),
    ).where(F.col("levels") >= 2)
    d1 = (F.col("levels") - 1).cast("int")
    d2 = (F.col("n_total") - F.col("levels")).cast("long")
    f = F.try_divide(F.col("ssb") / d1, F.col("ssw") / d2)
    out = per.select(
        F.col("column").alias("factor"),
        F.col("levels").cast("int").alias("groups"),
        F.col("n_total").cast("long").alias("n"),
        d1.alias("df_between"),
        d2.alias("df_within"),
        f.alias("f"),
    )
    out = out.withColumn("p", f_upper_tail(F.col("f"), F.col("df_between").cast("double"), F.col("df_within").cast("double")))
    tier = F.when(F.col("p") < 0.001, "⭐⭐⭐").when(F.col("p") < 0.05, "⭐").otherwise("")
    return out.withColumn("tier", tier)


def welch_stats(df: DataFrame, group_col: str, value: str, first, second) -> dict | None:
    """n, mean, sample variance and exact median of the two groups, one pass each."""
    v = F.col(value).cast("double")
    g = F.col(group_col)
    r = df.where(v.isNotNull()).agg(
        *[
            agg.alias(f"{name}{k}")
            for k, label in ((1, first), (2, second))
            for name, agg in (
                ("n", F.count_if(g == label)),
                ("m", F.avg(F.when(g == label, v))),
                ("v", F.var_samp(F.when(g == label, v))),
            )
        ]
    ).first()
    return {k: r[k] for k in ["n1", "n2", "m1", "m2", "v1", "v2"]}


def welch_row(s: dict) -> dict | None:
    """Welch t, Welch–Satterthwaite df; None when a group has < 2 values or
    both variances are 0."""
    n1, n2, v1, v2 = s["n1"], s["n2"], s["v1"], s["v2"]
    if n1 < 2 or n2 < 2 or v1 is None or v2 is None or (v1 == 0 and v2 == 0):
        return None
    a, b = v1 / n1, v2 / n2
    t = (s["m1"] - s["m2"]) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n1 - 1) + b * b / (n2 - 1))
    return {"t": t, "df": df}


def welch_ttest(df: DataFrame, group_col: str, value: str, first, second, min_n: int = 2) -> DataFrame:
    """One-sided Welch test that group ``first`` has the larger mean."""
    spark = df.sparkSession
    s = welch_stats(df, group_col, value, first, second)
    schema = "n1 bigint, n2 bigint, m1 double, m2 double, t double, df double"
    res = welch_row(s) if s["n1"] >= min_n and s["n2"] >= min_n else None
    if res is None:
        out = spark.createDataFrame([], schema)
    else:
        out = spark.createDataFrame([(s["n1"], s["n2"], s["m1"], s["m2"], res["t"], res["df"])], schema)
    return out.withColumn("p", t_upper_tail(F.col("t"), F.col("df")))
