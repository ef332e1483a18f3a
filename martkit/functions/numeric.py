"""Exact ratios rounded half up.

Money and counts stay exact (decimal or long) until the very end.  A rounded
figure is ``sign * ((200 * |n| + |d|) div (2 * |d|)) / 100``, where ``div`` is
Spark's exact integral division, so neither binary floating point nor an
intermediate decimal rounding touches the result.  A zero or NULL divisor
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(n: Column, d: Column, digits: int = 2) -> Column:
    """``n / d`` rounded half up (ties away from zero) to ``digits`` places, as double."""
    scale = 10 ** digits
    an, ad = F.abs(n), F.abs(d)
    quotient = F.call_function("div", an * (2 * scale) + ad, ad * 2)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (sign * quotient).cast("double") / scale)


def mean_of(total: Column, count: Column, digits: int = 2) -> Column:
    """Mean from an exact sum and its non-NULL count, rounded half up; NULL if none."""
    return round_ratio(total, count, digits)


def share_pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is NULL or 0."""
    return round_ratio(part * 100, whole, digits)


def round_money(total: Column) -> Column:
    """An exact decimal sum rounded half up to cents, as double."""
    return F.round(total, 2).cast("double")
