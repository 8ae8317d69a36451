"""Null-safe arithmetic on columns: no infinities, no NaN, no division errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The value when it is a finite number, else null (NaN and ±inf included)."""
    c = as_column(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_div(a, b) -> Column:
    """a / b, null when b is 0 or null or the quotient is not finite."""
    return finite_or_null(F.try_divide(as_column(a).cast("double"), as_column(b).cast("double")))


def log1p_safe(c) -> Column:
    """ln(1 + x); null for null or x ≤ −1."""
    c = as_column(c)
    return F.when(c > -1.0, F.log1p(c))


def clip_upper(c, hi: float) -> Column:
    """Cap at ``hi``; null stays null (unlike ``least``)."""
    c = as_column(c)
    return F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)
