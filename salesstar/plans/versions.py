"""What changed between two stored versions of a table.

A version is stored in slices by a hash of its key, with a digest of every
slice beside it.  Two versions are compared by their digests first; rows are read
only from slices whose digests differ, so versions that share most of their rows
are compared at the price of the rest.  Slices are buckets of the key at the same
time, so the rows of two versions meet without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.operators.changes import apply_customer_updates
from salesstar.operators.quality import deduplicate_order_lines
from salesstar.plans.storage import estimated_bytes, write_version
from salesstar.session import new_output_path

# Fewest slices of a version, and the size of the source table per slice.  Both versions need the same number.
SLICES = 64
SLICE_BYTES = 32 << 20


@dataclass(frozen=True)
class Version:
    """One stored version: its rows with their ``_slice``, and one digest row per slice."""

    rows: DataFrame
    digests: DataFrame


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # A hash skips NULLs, so which values are missing is hashed too.
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def slices_for(table: DataFrame) -> int:
    """Number of slices for versions made from ``table``.

    A multiple of the shuffle partitions: rows that were just grouped by their key
    then have each slice in one task, which writes it as one file.
    """
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = max(SLICES, estimated_bytes(table) // SLICE_BYTES)
    return -(-wanted // partitions) * partitions


def store_version(table: DataFrame, keys: Sequence[str], name: str, slices: int = SLICES, path: str | None = None) -> Version:
    """Store ``table`` in slices by its keys, with their digests."""
    spark = table.sparkSession
    path = path or new_output_path(spark, name)
    stored = f"{name}_{uuid.uuid4().hex[:12]}"
    # The hash by which Spark deals rows to buckets, so a slice is one bucket.
    (table.withColumn("_slice", F.pmod(F.hash(*keys), F.lit(slices)))
     .write.format("parquet").option("path", f"{path}/rows").partitionBy("_slice").bucketBy(slices, *keys).saveAsTable(stored))
    rows = spark.table(stored)
    # Two sums of independent row hashes, which don't depend on the order of rows.
    digests = rows.groupBy("_slice").agg(*[F.sum(_row_hash(table.columns, seed).cast("decimal(38,0)")).alias(f"digest_{seed}")
                                           for seed in (1, 2)])
    return Version(rows, write_version(digests, name, f"{path}/digests"))


def changed_rows(old: Version, new: Version, keys: Sequence[str]) -> DataFrame:
    """One row per key that isn't the same in both versions: ``change`` and ``changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``; only the last has
    ``changed_columns``, in table order.  NULL equals NULL.  Keys must be
    distinct within a version and never NULL.
    """
    same = old.digests.join(new.digests, old.digests.columns).select("_slice")
    slices = old.digests.select("_slice").union(new.digests.select("_slice")).distinct().join(same, "_slice", "left_anti")
    # At most one number per slice, so that only their folders are read.
    differing = [r[0] for r in slices.collect()]
    values = [c for c in new.rows.columns if c not in (*keys, "_slice")]

    def side(version: Version, name: str) -> DataFrame:
        return version.rows.where(F.col("_slice").isin(differing)).select(*keys, F.struct(*values).alias(name))

    both = side(old, "old").join(side(new, "new"), list(keys), "full_outer")
    differs = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.select(*keys, change.alias("change"), differs.alias("_differs"))
            .where((F.col("change") != "changed") | (F.size("_differs") > 0))
            .select(*keys, "change", F.when(F.col("change") == "changed", F.col("_differs"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def star_version_diff(sales: DataFrame, customers: DataFrame, updates: DataFrame,
                      as_of: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """Lines and customers that differ between the star as known before ``as_of`` and as known now.

    Both versions are stored: the latest version of every order line, and the
    customers with their latest change.
    """
    moment = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    tables = {
        "sales": (["order_id", "product_id"], deduplicate_order_lines(sales.where(F.col("loaded_at") < moment)),
                  deduplicate_order_lines(sales)),
        "customers": (["customer_id"], apply_customer_updates(customers, updates.where(F.col("changed_at") < moment)),
                      apply_customer_updates(customers, updates)),
    }
    slices = {"sales": slices_for(sales), "customers": slices_for(customers)}
    parts = []
    for name, (keys, old, new) in tables.items():
        found = changed_rows(store_version(old, keys, f"{name}_before", slices[name]),
                             store_version(new, keys, f"{name}_now", slices[name]), keys)
        ids = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("customer_id", "order_id", "product_id")]
        parts.append(found.select(F.lit(name).alias("table_name"), *ids, "change", "changed_columns"))
    return parts[0].unionByName(parts[1])
