"""Exact money arithmetic.

Amounts are decimals with two places; sums are widened to decimal(38,2) so no
total overflows.  Percentages are computed from the exact decimals and rounded
once, half away from zero, instead of rounding a rounded quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesstar.sources.schemas import TOTAL


def to_total(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(TOTAL)


def net_total(col: Column | str = "sales") -> Column:
    """Sum of the non-NULL amounts as decimal(38,2); NULL when there are none."""
    return F.sum(col).cast(TOTAL)


def percent_of(part: str, whole: str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, from the exact decimals.

    Both arguments are column names of decimals with the same scale.  The
    result is decimal(38, places); NULL when either side is NULL or ``whole`` is
    0.  Integer division of exact decimals, ``(2|a|*s + |b|) div 2|b|`` with
    ``s = 100 * 10^places``, yields the rounded value with no intermediate
    rounding.
    """
    scale = 100 * 10 ** places
    a, b = f"`{part}`", f"`{whole}`"
    quotient = F.expr(f"(abs({a}) * {2 * scale} + abs({b})) div (abs({b}) * 2)")
    negative = (F.col(part) < 0) != (F.col(whole) < 0)
    signed = F.when(negative, -quotient).otherwise(quotient)
    value = (signed.cast("decimal(20,0)") / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(F.col(whole) != 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
