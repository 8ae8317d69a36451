"""Projections, filters and distinct over whole tables.

All of these are narrow transformations (except :func:`deduplicate`, one
aggregation) that Catalyst fuses into the surrounding stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.functions.numeric import finite_or_null
from dwellframe.functions.text import coerce_numeric as _coerce_numeric
from dwellframe.functions.text import strip_ws


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; names absent from the table are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one projection (so swaps work); absent keys are ignored."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric columns (``kind='numeric'``) or the text columns
    (``kind='text'``), in table order."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    elif kind == "text":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*[F.col(f"`{c}`") for c in keep])


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from every column name and text value."""
    cols = []
    for f in df.schema.fields:
        name = f.name.strip()
        c = F.col(f"`{f.name}`")
        cols.append((strip_ws(c) if isinstance(f.dataType, T.StringType) else c).alias(name))
    return df.select(*cols)


def range_filter(df: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Keep rows with lo ≤ column ≤ hi (inclusive); a null value fails."""
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(cond)


def range_filter_with_count(df: DataFrame, column: str, lo=None, hi=None, removed_col: str = "removed") -> DataFrame:
    """:func:`range_filter` plus a column holding how many rows it removed.

    The count comes from one global aggregate (partial counts per task, one
    number to the driver); the filter itself stays narrow.
    """
    c = F.col(column)
    keep = c.isNotNull()
    if lo is not None:
        keep = keep & (c >= lo)
    if hi is not None:
        keep = keep & (c <= hi)
    removed = df.agg((F.count("*") - F.count_if(keep)).alias("r")).first()["r"]
    return df.where(keep).withColumn(removed_col, F.lit(removed).cast("long"))


def range_violations(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows outside [lo, hi] or equal to the column's minimum or maximum, with
    flags ``below``, ``above``, ``is_min``, ``is_max``. Null values never appear."""
    c = F.col(column)
    bounds = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    flagged = df.select(
        *df.columns,
        (c < lo).alias("below"),
        (c > hi).alias("above"),
        (c == F.lit(bounds["lo"])).alias("is_min"),
        (c == F.lit(bounds["hi"])).alias("is_max"),
    )
    return flagged.where(c.isNotNull() & (F.col("below") | F.col("above") | F.col("is_min") | F.col("is_max")))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Remove rows null in any listed column; blank text counts as present."""
    return df.na.drop(how="any", subset=list(subset))


def nullify_nonfinite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn ±infinity and NaN into null in floating-point columns."""
    targets = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns({c: finite_or_null(F.col(c)) for c in targets})


def coerce_numeric(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Text to number where the trimmed text is a plain decimal number, else null."""
    return df.withColumn(output or column, _coerce_numeric(F.col(column)))


def deduplicate(
    df: DataFrame,
    columns: Sequence[str],
    id_col: str,
    time_col: str | None = None,
    first_time_col: str = "first_seen",
    copies_col: str = "copies",
) -> DataFrame:
    """Collapse rows equal in ``columns`` (nulls equal), keeping the smallest
    ``id_col``, the earliest ``time_col`` and the group size.

    One aggregation with map-side combine: a group of copies, however large,
    is reduced to one partial row per partition before the shuffle.
    """
    aggs = [F.min(id_col).alias(id_col)]
    if time_col:
        aggs.append(F.min(time_col).alias(first_time_col))
    aggs.append(F.count("*").alias(copies_col))
    out = df.groupBy(*columns).agg(*aggs)
    tail = [first_time_col] if time_col else []
    return out.select(id_col, *columns, *tail, copies_col)


def surplus_rows(deduplicated: DataFrame, copies_col: str = "copies") -> int:
    """Rows a deduplication removed: sum(copies) − groups."""
    r = deduplicated.agg(F.sum(copies_col).alias("s"), F.count("*").alias("g")).first()
    return int((r["s"] or 0) - r["g"])
