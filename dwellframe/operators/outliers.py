"""Outlier handling: IQR fences, z-scores and capping.

The fences are fitted with one distributed statistic per column (exact
quantiles, or mean and sample deviation) and applied as a narrow filter.
Columns are processed in sequence, each on the rows the previous one kept.
Null values always survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.functions.numeric import clip_upper
from dwellframe.operators.quantiles import quantile_values

ACTIONS = ("remove", "replace_nan")


def _numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def iqr_fences(df: DataFrame, column: str, threshold: float = 1.5) -> tuple[float, float] | None:
    q1, q3 = quantile_values(df, column, [0.25, 0.75])
    if q1 is None:
        return None
    iqr = q3 - q1
    return q1 - threshold * iqr, q3 + threshold * iqr


def _apply(df: DataFrame, column: str, lo: float, hi: float, action: str, strict_inside: bool = False) -> DataFrame:
    c = F.col(column)
    inside = c.between(lo, hi)
    if action == "remove":
        return df.where(c.isNull() | inside)
    return df.withColumn(column, F.when(inside, c))


def outliers_iqr(df: DataFrame, columns: Sequence[str], threshold: float = 1.5, action: str = "remove") -> DataFrame:
    """Drop rows (or null cells) strictly outside [Q1 − t·IQR, Q3 + t·IQR]."""
    if action not in ACTIONS:
        raise ValueError(f"action must be one of {ACTIONS}")
    for col in columns:
        if col not in df.columns or not _numeric(df, col):
            continue
        fences = iqr_fences(df, col, threshold)
        if fences is not None:
            df = _apply(df, col, fences[0], fences[1], action)
    return df


def outliers_zscore(df: DataFrame, columns: Sequence[str], threshold: float, action: str = "remove") -> DataFrame:
    """Drop rows (or null cells) with |x − mean| / sample std > threshold.

    A column whose sample deviation is 0 or undefined is left alone. The
    threshold has no default on purpose: 3 is the usual choice.
    """
    if action not in ACTIONS:
        raise ValueError(f"action must be one of {ACTIONS}")
    for col in columns:
        if col not in df.columns or not _numeric(df, col):
            continue
        r = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
        m, s = r["m"], r["s"]
        if s is None or not s > 0:
            continue
        z = F.abs(F.col(col) - F.lit(m)) / F.lit(s)
        keep = z <= threshold
        df = df.where(F.col(col).isNull() | keep) if action == "remove" else df.withColumn(col, F.when(keep, F.col(col)))
    return df


def clip(df: DataFrame, caps: dict[str, float], suffix: str = "_Clipped") -> DataFrame:
    """Cap each column at its upper bound into ``<column><suffix>``; null stays null."""
    return df.withColumns({f"{c}{suffix}": clip_upper(F.col(c), hi) for c, hi in caps.items()})
