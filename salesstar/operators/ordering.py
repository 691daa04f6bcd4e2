"""Global ordering helpers that keep the work distributed.

A window with no ``partitionBy`` moves every row into one task.  That is fine
for a monthly series (a dozen rows a year) but not for a table whose size grows
with the data, such as one row per product group.  :func:`global_running_total`
ranks and accumulates such a table with a range-partitioned sort instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesstar.session import checkpointed


def global_running_total(df: DataFrame, order: Sequence[Column], value: str,
                         position: str = "position", running: str = "running_total") -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and the running sum of non-NULL ``value``.

    ``order`` must be a total order (no ties).  The rows are range-partitioned
    by a distributed sort and the sorted table is checkpointed, which pins the
    partition boundaries; each range is then numbered within its own task, and
    per-range counts and sums -- one row per range, so their size is bounded by
    the partition count -- give every range its offset.  The running sum is
    NULL until the first non-NULL value.
    """
    order = list(order)
    ranked = checkpointed(df.orderBy(*order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(*order)
    local = (ranked
             .withColumn("_pos", F.row_number().over(within))
             .withColumn("_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, 0))))
    per_range = ranked.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(before).alias("_s_before"))
    joined = local.join(F.broadcast(offsets), "_range")
    run = F.when(F.col("_run").isNull() & F.col("_s_before").isNull(), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_s_before"), F.lit(0)))
    out = joined.withColumn(position, (F.col("_pos") + F.col("_n_before")).cast("bigint")) \
        .withColumn(running, run.cast(df.schema[value].dataType))
    return out.drop("_range", "_pos", "_run", "_n_before", "_s_before")


def next_in_group(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
                  prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: its value on the group's next row in ``order``.

    ``order`` must be a total order within a group; the last row of a group
    gets NULLs.  A window partitioned by the group alone would put a hot group
    in one task.  Instead the rows are range-partitioned by (group, order) by
    a distributed sort, so a hot group spans several ranges; the sorted table
    is checkpointed to pin the ranges; rows get their successor within their
    own (range, group) slice; and the last row of a slice takes the first row
    of the group's next slice, looked up in a table with one row per slice.
    """
    order, carry = list(order), list(carry)
    ranked = checkpointed(df.orderBy(group, *order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range", group).orderBy(*order)
    local = ranked.select("*", F.lead(F.lit(1)).over(within).isNull().alias("_last"),
                          *[F.lead(c).over(within).alias(f"_n_{c}") for c in carry])
    first = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                     *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)])
    firsts = ranked.groupBy("_range", group).agg(F.min(first).alias("_first"))
    later = Window.partitionBy(group).orderBy("_range")
    boundary = firsts.select(F.col("_range").alias("_b_range"), F.col(group).alias("_b_group"),
                             F.lead("_first").over(later).alias("_next_first"))
    # Null-safe on the group, so a NULL group is stitched across ranges like any other.
    on = (F.col("_range") == F.col("_b_range")) & F.col(group).eqNullSafe(F.col("_b_group"))
    joined = local.join(boundary, on, "left")
    nexts = [F.when(F.col("_last"), F.col(f"_next_first._c{i}")).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}")
             for i, c in enumerate(carry)]
    return joined.select(*df.columns, *nexts)
