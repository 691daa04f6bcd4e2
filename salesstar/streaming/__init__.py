"""Structured Streaming jobs over arriving order lines and customer changes.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off without counting a line twice.  Aggregates are kept in
Spark's state store and written through :mod:`salesstar.streaming.sinks`.
"""
