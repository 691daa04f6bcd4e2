"""Customer value tiers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier labels and the default lower bounds (inclusive) of the mean line amount.
HIGH = "High-Value"
MEDIUM = "Medium-Value"
LOW = "Low-Value"
HIGH_BOUND = 500
MEDIUM_BOUND = 100


def value_tier(amount_sum: Column, amount_count: Column,
               high: float | int | Decimal = HIGH_BOUND,
               medium: float | int | Decimal = MEDIUM_BOUND) -> Column:
    """Tier of a mean amount, compared exactly as ``sum >= bound * count``.

    Comparing the exact decimal sum avoids the rounding of a decimal average
    (29,999 lines of 500.00 and one of 499.99 average just under 500).  A group
    with no amount has a NULL mean and is Low-Value.
    """
    hi = F.lit(Decimal(str(high)))
    mid = F.lit(Decimal(str(medium)))
    return (F.when(amount_sum >= hi * amount_count, F.lit(HIGH))
            .when(amount_sum >= mid * amount_count, F.lit(MEDIUM))
            .otherwise(F.lit(LOW)))
