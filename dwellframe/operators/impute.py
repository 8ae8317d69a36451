"""Missing-value repair.

Fitted fills (mean, median, mode) compute their statistic with one distributed
aggregate and bring back a single value per column; the fill itself is a
narrow ``coalesce``. Forward fill scans ranges of rows side by side and carries
values from one range to the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellframe.functions.numeric import safe_div
from dwellframe.operators.quantiles import column_modes, quantile_values


def fitted_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    if not columns:
        return {}
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fitted_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {c: quantile_values(df, c, [0.5])[0] for c in columns}


def _fill(df: DataFrame, values: Mapping[str, object], outputs: Mapping[str, str] | None = None) -> DataFrame:
    outputs = outputs or {}
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = {}
    for c, v in values.items():
        out = outputs.get(c, c)
        if v is None:
            cols[out] = F.col(c)
            continue
        target = fields[c]
        if isinstance(target, T.NumericType) and not isinstance(target, (T.DoubleType, T.FloatType)):
            # An integer column filled with a fractional statistic becomes double.
            cols[out] = F.coalesce(F.col(c).cast("double"), F.lit(float(v)))
        else:
            cols[out] = F.coalesce(F.col(c), F.lit(v).cast(target))
    return df.withColumns(cols)


def impute_mean(df: DataFrame, columns: Sequence[str], outputs: Mapping[str, str] | None = None) -> DataFrame:
    """Fill nulls with the mean of non-null values; an all-null column stays null."""
    means = fitted_means(df, columns)
    return _fill(df.withColumns({c: F.col(c).cast("double") for c in columns}), means, outputs)


def impute_median(df: DataFrame, columns: Sequence[str], outputs: Mapping[str, str] | None = None) -> DataFrame:
    """Fill nulls with the exact interpolated median of non-null values."""
    medians = fitted_medians(df, columns)
    return _fill(df.withColumns({c: F.col(c).cast("double") for c in columns}), medians, outputs)


def impute_mode(df: DataFrame, columns: Sequence[str], outputs: Mapping[str, str] | None = None) -> DataFrame:
    """Fill nulls with the most frequent value (ties to the smallest)."""
    return _fill(df, column_modes(df, columns), outputs)


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of each column with its constant; a None constant is a no-op."""
    return _fill(df, {c: v for c, v in values.items() if c in df.columns})


def apply_strategies(df: DataFrame, strategies: Mapping[str, str], fill_values: Mapping[str, object] | None = None) -> DataFrame:
    """Column-by-column imputation in map order: 'mean', 'median', 'mode',
    'constant', 'drop'. Each statistic is fitted on the rows left by the
    strategies before it, so a 'drop' changes what later columns see."""
    fill_values = fill_values or {}
    for c, how in strategies.items():
        if c not in df.columns:
            continue
        if how == "mean":
            df = impute_mean(df, [c])
        elif how == "median":
            df = impute_median(df, [c])
        elif how == "mode":
            df = impute_mode(df, [c])
        elif how == "constant":
            df = impute_constant(df, {c: fill_values.get(c)})
        elif how == "drop":
            df = df.where(F.col(c).isNotNull())
        else:
            raise ValueError(f"unknown strategy {how!r} for column {c!r}")
    return df


def forward_fill(df: DataFrame, column: str, order_cols: Sequence[str], output: str | None = None) -> DataFrame:
    """Carry the last non-null ``column`` value down the rows in ``order_cols`` order.

    The rows are dealt to ranges of all order columns and of their own number,
    so that rows with one busy timestamp, or even with equal keys, are spread
    too. Each range fills within itself in one pass; the last value of every
    range is carried over to those after it. Leading nulls stay null, and rows
    with equal keys follow each other in any order.
    """
    output = output or column
    keys = [*order_cols, "__number"]
    # Written once, so that the ranges stay the same in every later job and retry.
    ranged = (
        df.withColumn("__number", F.monotonically_increasing_id())
        .repartitionByRange(*map(F.col, keys))
        .sortWithinPartitions(*keys)
        .withColumn("__range", F.spark_partition_id())
        .checkpoint()
    )
    kind = df.schema[column].dataType

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            values = batch.column(column)
            if last is not None:
                values = pa.concat_arrays([last, values])
            at = np.arange(len(values))
            known = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), at, 0))
            filled = values.take(pa.array(known))
            if last is not None:
                filled = filled[1:]
            if len(filled):
                last = filled[-1:]
            yield pa.RecordBatch.from_arrays([*batch.columns, filled], [*batch.schema.names, "__within"])

    within = ranged.mapInArrow(fill, T.StructType([*ranged.schema.fields, T.StructField("__within", kind)]))
    ends = ranged.groupBy("__range").agg(
        F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*keys))).alias("__end")
    )
    # One row for each range.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("__range", F.last("__end", ignorenulls=True).over(before).alias("__carried"))
    out = within.join(F.broadcast(carried), "__range").withColumn(output, F.coalesce("__within", "__carried"))
    return out.drop("__number", "__range", "__within", "__carried")


def impute_by_identity(df: DataFrame, price: str, unit_price: str, area: str, embedded_area: str) -> DataFrame:
    """Use price = unit price × area: fill unit price from price / embedded
    area, drop rows still without one, then fill area from price / unit price."""
    df = df.withColumn(unit_price, F.coalesce(F.col(unit_price), safe_div(price, embedded_area)))
    df = df.where(F.col(unit_price).isNotNull())
    return df.withColumn(area, F.coalesce(F.col(area), safe_div(price, unit_price)))


def cross_check_area(
    df: DataFrame, area: str, price: str, unit_price: str, threshold: float = 5.0, flag: str = "repaired"
) -> DataFrame:
    """Replace an area at least ``threshold`` times larger than price / unit
    price implies; only too-large areas are repaired, null ratios pass."""
    implied = safe_div(price, unit_price)
    ratio = safe_div(area, implied)
    bad = F.coalesce((implied > 0) & (ratio >= threshold), F.lit(False))
    return df.withColumns({area: F.when(bad, implied).otherwise(F.col(area)), flag: bad})
