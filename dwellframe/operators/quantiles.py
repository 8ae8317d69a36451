"""Exact order statistics and modes that stay distributed under skew.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, so
one hot group (a district holding a third of all rows) would land in a single
task. Here an exact quantile is found by narrowing a value bracket instead:

1. one aggregate gives each group's count, minimum and maximum;
2. while a bracket still holds more than ``cap`` rows, one pass builds a
   ``bins``-wide equal-width histogram of the bracket (partial aggregation,
   a tiny shuffle) and keeps only the bin holding the wanted rank;
3. the few rows left in each bracket are ranked with a window.

Only bracket bounds (a few numbers per group) travel between passes, and no
task ever sorts more than ``cap`` values of one group. The bounds are broadcast:
a join by group would first bring all values of a group into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_GROUP = "__grp"
MAX_COLLECTED_TARGETS = 10_000


def _keys(group_cols: Sequence[str]) -> list[str]:
    return list(group_cols) if group_cols else [_GROUP]


def _join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _values(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    v = F.col(value_col).cast("double")
    out = df.select(*[F.col(g) for g in group_cols], v.alias("v"))
    if not group_cols:
        out = out.withColumn(_GROUP, F.lit(0))
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _targets(n: int, probs: Sequence[float]) -> list[tuple[float, int, float]]:
    """(prob, k0, frac) of each probability for a group of n values."""
    out = []
    for p in probs:
        pos = float(p) * (n - 1)
        k0 = int(math.floor(pos))
        out.append((float(p), k0, pos - k0))
    return out


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    bins: int = 1024,
    cap: int = 200_000,
    max_passes: int = 12,
) -> DataFrame:
    """Linearly interpolated quantiles (position p·(n − 1)) of non-null values.

    Returns one row per group and probability: ``group_cols..., prob, n, value``.
    Groups without a non-null value do not appear. With up to
    ``MAX_COLLECTED_TARGETS`` groups the bracket bookkeeping happens on the
    driver (two jobs when no bracket needs narrowing); beyond that it stays in
    DataFrames.
    """
    spark = df.sparkSession
    keys = _keys(group_cols)
    base = _values(df, value_col, group_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = base.groupBy(*keys).agg(
            F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
        rows = stats.limit(MAX_COLLECTED_TARGETS + 1).collect()
        if len(rows) > MAX_COLLECTED_TARGETS:
            return _exact_quantiles_distributed(base, stats, keys, group_cols, probs, bins, cap, max_passes)
        key_fields = [f for f in stats.schema.fields if f.name in keys]
        state = []
        per_prob = []
        for r in rows:
            kv = tuple(r[k] for k in keys)
            ks = set()
            for p, k0, frac in _targets(r["n"], probs):
                per_prob.append((kv, p, r["n"], k0, frac))
                ks.add(k0)
                if frac > 0:
                    ks.add(k0 + 1)
            for k in sorted(ks):
                state.append([kv, k, r["lo"], r["hi"], 0, r["n"]])
        state_schema = T.StructType(
            key_fields
            + [
                T.StructField("k", T.LongType()),
                T.StructField("lo", T.DoubleType()),
                T.StructField("hi", T.DoubleType()),
                T.StructField("below", T.LongType()),
                T.StructField("cnt", T.LongType()),
            ]
        )
        for _ in range(max_passes):
            active = [s for s in state if s[5] > cap and s[2] < s[3]]
            if not active:
                break
            sdf = F.broadcast(spark.createDataFrame([(*s[0], *s[1:]) for s in state], state_schema))
            narrowed = {
                (tuple(r[k] for k in keys), r["k"]): r
                for r in _refine(base, sdf, keys, bins, cap, materialize=False).collect()
            }
            for s in state:
                r = narrowed[(s[0], s[1])]
                s[2], s[3], s[4], s[5] = r["lo"], r["hi"], r["below"], r["cnt"]
        sdf = F.broadcast(spark.createDataFrame([(*s[0], *s[1:]) for s in state], state_schema))
        values = {(tuple(r[k] for k in keys), r["k"]): r["value"] for r in _pick(base, sdf, keys).collect()}
    finally:
        base.unpersist()
    out_rows = []
    for kv, p, n, k0, frac in per_prob:
        v0 = values[(kv, k0)]
        v = v0 + frac * (values[(kv, k0 + 1)] - v0) if frac > 0 else v0
        out_rows.append((*kv, p, n, v))
    out_schema = T.StructType(
        [f for f in key_fields if f.name in group_cols]
        + [
            T.StructField("prob", T.DoubleType()),
            T.StructField("n", T.LongType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    if not group_cols:
        out_rows = [r[1:] for r in out_rows]
    return spark.createDataFrame(out_rows, out_schema)


def _exact_quantiles_distributed(base, stats, keys, group_cols, probs, bins, cap, max_passes) -> DataFrame:
    """Bracket bookkeeping in DataFrames, for very many groups."""
    spark = base.sparkSession
    if True:
        prob_rows = [
            F.struct(F.lit(float(p)).alias("prob"), F.lit(float(p)).alias("p")) for p in probs
        ]
        per_prob = stats.select(*keys, "n", "lo", "hi", F.explode(F.array(*prob_rows)).alias("q"))
        pos = F.col("q.p") * (F.col("n") - 1)
        per_prob = per_prob.select(
            *keys,
            "n",
            "lo",
            "hi",
            F.col("q.prob").alias("prob"),
            F.floor(pos).cast("long").alias("k0"),
            (pos - F.floor(pos)).alias("frac"),
        )
        # Ranks (0-based) whose values are needed.
        ranks = per_prob.select(
            *keys,
            "n",
            "lo",
            "hi",
            F.explode(
                F.array_distinct(
                    F.array(
                        F.col("k0"),
                        F.when(F.col("frac") > 0, F.col("k0") + 1).otherwise(F.col("k0")),
                    )
                )
            ).alias("k"),
        ).distinct()
        state = ranks.select(
            *keys, "k", "lo", "hi", F.lit(0).cast("long").alias("below"), F.col("n").alias("cnt")
        ).persist(StorageLevel.MEMORY_AND_DISK)

        for _ in range(max_passes):
            active = state.where((F.col("cnt") > cap) & (F.col("lo") < F.col("hi")))
            if active.isEmpty():
                break
            state = _refine(base, state, keys, bins, cap)

        resolved = _pick(base, state, keys).checkpoint()

    v0 = resolved.select(*keys, F.col("k").alias("k0"), F.col("value").alias("v0"))
    v1 = resolved.select(*keys, F.col("k").alias("k1"), F.col("value").alias("v1"))
    out = per_prob.join(v0, on=[*keys, "k0"]).withColumn(
        "k1", F.when(F.col("frac") > 0, F.col("k0") + 1).otherwise(F.col("k0"))
    )
    out = out.join(v1, on=[*keys, "k1"])
    value = F.when(F.col("frac") > 0, F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).otherwise(
        F.col("v0")
    )
    cols = [F.col(g) for g in group_cols] + [F.col("prob"), F.col("n"), value.alias("value")]
    return out.select(*cols).checkpoint()


def _refine(
    base: DataFrame, state: DataFrame, keys: Sequence[str], bins: int, cap: int, materialize: bool = True
) -> DataFrame:
    """One histogram pass that narrows every bracket still above ``cap`` rows."""
    active = state.where((F.col("cnt") > cap) & (F.col("lo") < F.col("hi")))
    done = state.where(~((F.col("cnt") > cap) & (F.col("lo") < F.col("hi"))))
    a = active.alias("a")
    joined = base.alias("b").join(a, on=_join_cond(base.alias("b"), a, keys)).where(
        F.col("b.v").between(F.col("a.lo"), F.col("a.hi"))
    )
    width = F.col("a.hi") - F.col("a.lo")
    bin_ = F.least(F.floor((F.col("b.v") - F.col("a.lo")) / width * bins).cast("int"), F.lit(bins - 1))
    hist = joined.groupBy(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.k").alias("k"),
                          F.col("a.below").alias("below"), bin_.alias("bin")).agg(
        F.count("*").alias("c"), F.min("b.v").alias("bmin"), F.max("b.v").alias("bmax")
    )
    w = Window.partitionBy(*keys, "k").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
    rank_in = F.col("k") - F.col("below")
    chosen = hist.where((rank_in >= F.col("before")) & (rank_in < F.col("before") + F.col("c"))).select(
        *keys,
        "k",
        F.col("bmin").alias("lo"),
        F.col("bmax").alias("hi"),
        (F.col("below") + F.col("before")).alias("below"),
        F.col("c").alias("cnt"),
    )
    new_state = done.unionByName(chosen)
    if not materialize:
        return new_state
    new_state = new_state.persist(StorageLevel.MEMORY_AND_DISK)
    new_state.count()
    state.unpersist()
    return new_state


def _pick(base: DataFrame, state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Value at each wanted rank, ranking only the rows left in its bracket."""
    single = state.where(F.col("lo") == F.col("hi")).select(*keys, "k", F.col("lo").alias("value"))
    multi = state.where(F.col("lo") < F.col("hi")).alias("s")
    joined = base.alias("b").join(multi, on=_join_cond(base.alias("b"), multi, keys)).where(
        F.col("b.v").between(F.col("s.lo"), F.col("s.hi"))
    ).select(*[F.col(f"s.{k}").alias(k) for k in keys], F.col("s.k").alias("k"),
             F.col("s.below").alias("below"), F.col("b.v").alias("v"))
    w = Window.partitionBy(*keys, "k").orderBy("v")
    ranked = joined.withColumn("rn", F.row_number().over(w))
    picked = ranked.where(F.col("rn") == F.col("k") - F.col("below") + 1).select(
        *keys, "k", F.col("v").alias("value")
    )
    return single.unionByName(picked)


def quantile_values(df: DataFrame, value_col: str, probs: Sequence[float], **kw) -> list[float | None]:
    """Whole-table quantiles as Python floats, in the order of ``probs``."""
    rows = {r["prob"]: r["value"] for r in exact_quantiles(df, value_col, probs, **kw).collect()}
    return [rows.get(float(p)) for p in probs]


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column, ties to the smallest value.

    Counting is one ``groupBy(column, value)`` with map-side partial
    aggregation, so any number of distinct values is handled; only the
    winners reach the driver. Numeric columns compare numerically, text by
    code point. An all-null column maps to None.
    """
    if not cols:
        return {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c in cols:
        numeric = isinstance(fields[c], T.NumericType)
        entries.append(
            F.struct(
                F.lit(c).alias("col"),
                F.col(c).cast("string").alias("val"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("val").isNotNull())
    counts = long.groupBy("col", "val", "num").agg(F.count("*").alias("cnt"))
    best = counts.groupBy("col").agg(
        F.min_by(F.struct("val", "num"), F.struct((-F.col("cnt")).alias("neg"), "num", "val")).alias("m")
    )
    out: dict[str, object] = {c: None for c in cols}
    for r in best.collect():
        numeric = isinstance(fields[r["col"]], T.NumericType)
        out[r["col"]] = r["m"]["num"] if numeric else r["m"]["val"]
    return out


def order_statistic(df: DataFrame, value_col: str, k: int, bins: int = 1024, cap: int = 200_000) -> float | None:
    """The k-th smallest (0-based) non-null value of a column, exactly, by
    the same bracket narrowing as :func:`exact_quantiles`."""
    spark = df.sparkSession
    keys = [_GROUP]
    base = _values(df, value_col, ()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        r = base.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if r["n"] == 0 or not 0 <= k < r["n"]:
            return None
        schema = "__grp int, k long, lo double, hi double, below long, cnt long"
        state = [0, k, r["lo"], r["hi"], 0, r["n"]]
        while state[5] > cap and state[2] < state[3]:
            sdf = F.broadcast(spark.createDataFrame([tuple(state)], schema))
            n = _refine(base, sdf, keys, bins, cap, materialize=False).first()
            state = [0, k, n["lo"], n["hi"], n["below"], n["cnt"]]
        sdf = F.broadcast(spark.createDataFrame([tuple(state)], schema))
        return _pick(base, sdf, keys).first()["value"]
    finally:
        base.unpersist()
