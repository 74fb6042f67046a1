"""Null-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or ``den`` is 0,
    never infinite (plain division raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that averages skip it as missing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
