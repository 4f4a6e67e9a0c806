"""Numeric expressions with explicit NULL and zero handling."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, with -0.0 folded to 0.0.

    The same arithmetic is easy to restate in SQL engines, so results compare exactly.
    """
    scale = float(10 ** digits)
    r = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return r + F.lit(0.0)


r2 = round_half_away


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den != 0, num / den)


def pct_of_day(hours: Column) -> Column:
    """Percentage of a nominal 24-hour day, rounded to 2 decimals."""
    return round_half_away(F.lit(100.0) * hours / F.lit(24.0))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (0 for an empty group)."""
    return F.count(F.when(cond, F.lit(1))).cast("bigint")
