"""Column expressions shared by the operators.

All are built from Spark's own SQL functions, so they stay inside whole-stage
code generation and never call into Python.
"""

from salesstar.functions.dates import month_close_time, month_start
from salesstar.functions.money import net_total, percent_of, ratio, to_total
from salesstar.functions.text import title_case
from salesstar.functions.tiers import HIGH, LOW, MEDIUM, value_tier

__all__ = [
    "HIGH", "LOW", "MEDIUM", "month_close_time", "month_start", "net_total",
    "percent_of", "ratio", "title_case", "to_total", "value_tier",
]
