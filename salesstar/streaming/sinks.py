"""Exactly-once output of streaming aggregates.

Update-mode aggregates emit, per micro-batch, the keys whose value changed.
:class:`Changelog` writes each attempt at a batch to its own
``batch_id=N/attempt=<id>`` folder and never deletes anything.  A restart
replays an uncommitted batch from the same offsets and state version, so every
complete attempt of a batch holds the same rows; readers take one complete
attempt per batch (a write that died before committing leaves no visible
files).  :func:`latest_rows` reads the current table: for each key the row of
the latest batch that touched it.

:func:`compact_changelog` writes the current table as a snapshot up to the
latest batch, beside the changelog; readers then start from the newest
snapshot and read only later batches, so reading stays cheap in a long run.
A snapshot counts only once a one-row mark says that it is complete, so one
whose write died half-way hides no rows.
Old batches are skipped by partition pruning, not deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# One row per complete snapshot: the last batch it covers and its folder's name.
MARKS = "upto long, attempt string"


class Changelog:
    """A ``foreachBatch`` target writing each micro-batch to ``<path>/batch_id=<N>/attempt=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")


def one_attempt_per_batch(log: DataFrame) -> DataFrame:
    """Rows of the latest complete attempt of every batch (attempts of a batch are equal)."""
    chosen = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # One row per batch: the chosen attempts are few next to the rows they select.
    return log.join(F.broadcast(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")


def snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def marks_root(path: str) -> str:
    return f"{snapshot_root(path)}_complete"


def _snapshot_path(path: str, upto: int, attempt: str) -> str:
    return f"{snapshot_root(path)}/upto={upto}/attempt={attempt}"


def _with_columns(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType([*schema.fields, *extra])


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def _latest_snapshot(spark: SparkSession, path: str, schema: T.StructType):
    """The newest complete snapshot's rows with ``batch_id`` set to the batch it covers, and that batch; or two Nones."""
    try:
        marks = spark.read.schema(MARKS).parquet(marks_root(path))
        newest = marks.orderBy(F.desc("upto"), F.desc("attempt")).first()
    except Exception as exc:
        if _missing(exc):
            return None, None
        raise
    if newest is None:
        return None, None
    rows = spark.read.schema(schema).parquet(_snapshot_path(path, newest.upto, newest.attempt))
    return rows.withColumn("batch_id", F.lit(newest.upto).cast("long")), newest.upto


def logged_rows(spark: SparkSession, path: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """All rows of a changelog with their ``batch_id``, one attempt per batch; empty before the first batch."""
    full = _with_columns(schema, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()))
    try:
        log = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if not _missing(exc):
            raise
        log = spark.createDataFrame([], full)
    if after is not None:
        log = log.where(F.col("batch_id") > after)
    return one_attempt_per_batch(log)


def latest_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current value per key: its row from the latest batch that emitted it.

    Starts from the newest snapshot, if any, and reads only later batches.  A
    max over (batch_id, row) per key is an ordinary partial aggregation, so
    reading back never gathers a key's history in one place.
    """
    keys = list(keys)
    values = [f.name for f in schema.fields if f.name not in keys]
    snapshot, upto = _latest_snapshot(spark, path, schema)
    log = logged_rows(spark, path, schema, upto)
    if snapshot is not None:
        log = log.unionByName(snapshot)
    latest = F.max(F.struct("batch_id", *values)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
        .select(*[f.name for f in schema.fields])


def compact_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot covering every batch written so far.

    Returns the last batch id the snapshot covers (None when there is nothing
    to compact).  Safe to run beside the streaming query: batches written
    later are read on top of the snapshot, and a replayed batch it covers
    holds the same rows as the attempt it read.
    """
    snapshot, upto = _latest_snapshot(spark, path, schema)
    newest = logged_rows(spark, path, schema, upto).agg(F.max("batch_id")).first()[0]
    if newest is None:
        return upto
    current = latest_rows(spark, path, schema, keys)
    attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    current.write.mode("errorifexists").parquet(_snapshot_path(path, newest, attempt))
    # A single row is a single file, which appears whole or not at all.
    spark.createDataFrame([(newest, attempt)], MARKS).coalesce(1).write.mode("append").parquet(marks_root(path))
    return newest
