"""Operators: functions from DataFrames to a DataFrame.

They never run an action; callers decide when and where results are computed
or written.  Reports take the customer table as the caller passes it, so pass it
through :func:`salesstar.operators.quality.standardize_region_case` first, as
the report jobs do.
"""
