"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date, as a date; NULL stays NULL."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def month_close_time(month: Column | str, grace_days: int = 30) -> Column:
    """Close time of a month's books: 00:00 on day ``grace_days`` after the next month starts.

    With the default, January 2023 closes at 2023-03-03 00:00.
    """
    month = F.col(month) if isinstance(month, str) else month
    return F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
