"""Loading uploaded line files into the fact.

:func:`ingest_line_uploads` types a set of lines in one pass and appends the
valid ones to the order-lines table, the rest to a quarantine table.
:func:`incremental_upload_load` does the same file by file in file-name order,
recording durably which files are loaded so that a stopped run resumes without
losing or repeating a line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.session import checkpointed
from salesstar.sources.uploads import FIELDS, distinct_lines, type_upload_lines

LOADED_COLUMNS = ["file_name", "line_no", *FIELDS]


def _write_split(typed: DataFrame, fact_path: str, quarantine_path: str, mode: str) -> None:
    """Loaded lines (typed) to ``fact_path``; quarantined lines (raw text and reason) to ``quarantine_path``."""
    typed.where(F.col("status") == "loaded").select(*LOADED_COLUMNS).write.mode(mode).parquet(fact_path)
    (typed.where(F.col("status") == "quarantined")
     .select("file_name", "line_no", *[F.col(f"raw_{f}").alias(f) for f in FIELDS], "reason")
     .write.mode(mode).parquet(quarantine_path))


def ingest_line_uploads(lines: DataFrame, fact_path: str, quarantine_path: str) -> DataFrame:
    """Type distinct lines; append new loaded ones to ``fact_path`` and new others to ``quarantine_path``.

    A line that either table holds already, by file name and line number, is
    not written again, so a load may be stopped and repeated.

    Redelivered copies are removed once and the distinct lines stored, so
    both writes read the same typed lines without de-duplicating twice.
    Quarantined lines keep their delivered text and reason, so they can be
    corrected and sent again.  Returns every distinct line with ``status``
    and ``reason``, read back from the two tables.
    """
    spark = lines.sparkSession
    distinct = checkpointed(distinct_lines(lines))
    keys = ["file_name", "line_no"]
    present = [stored_table(spark, path, distinct.select(*keys).schema) for path in (fact_path, quarantine_path)]
    new = checkpointed(distinct.join(present[0].unionByName(present[1]), keys, "left_anti"))
    _write_split(type_upload_lines(new, keep_raw=True), fact_path, quarantine_path, "append")
    loaded_schema = type_upload_lines(distinct).select(*LOADED_COLUMNS).schema
    loaded = spark.read.schema(loaded_schema).parquet(fact_path) \
        .withColumn("status", F.lit("loaded")).withColumn("reason", F.lit(None).cast("string"))
    q_schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                             *[T.StructField(f, T.StringType()) for f in FIELDS],
                             T.StructField("reason", T.StringType())])
    rejected = spark.read.schema(q_schema).parquet(quarantine_path).select(
        "file_name", "line_no", *[F.lit(None).cast(loaded_schema[c].dataType).alias(c) for c in FIELDS],
        F.lit("quarantined").alias("status"), "reason")
    return loaded.unionByName(rejected).join(distinct.select(*keys), keys, "left_semi")


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


_MANIFEST = T.StructType([T.StructField("file_name", T.StringType()),
                          T.StructField("attempt", T.StringType()),
                          T.StructField("batch_id", T.LongType())])


def _committed(spark: SparkSession, state_dir: str) -> DataFrame:
    return stored_table(spark, f"{state_dir}/manifest", _MANIFEST)


def incremental_upload_load(lines: DataFrame, state_dir: str, files_per_batch: int | None = None,
                            max_batches: int | None = None) -> DataFrame:
    """Load upload files in ascending file-name order, each file name exactly once.

    Each batch takes the next ``files_per_batch`` unloaded file names (by default all), types
    their distinct lines and writes loaded lines to
    ``fact/batch_id=N/attempt=A`` and quarantined ones to
    ``quarantine/batch_id=N/attempt=A``, and only then commits the batch's
    file names with its attempt to ``manifest/batch_id=N``.  A batch cut short
    is redone under a new attempt; the dead attempt's files stay but are never
    read, since readers see only committed (batch, attempt) pairs.  Files
    already in the manifest are skipped whole, so a redelivered file adds
    nothing.  ``max_batches`` stops early (a later call
    resumes); returns the loaded fact over every committed batch.
    """
    spark = lines.sparkSession
    # One row per delivered file name, stored once per run so batches do not rescan the lines.
    delivered = checkpointed(lines.select("file_name").distinct())
    done = 0
    while max_batches is None or done < max_batches:
        committed = _committed(spark, state_dir)
        next_id = (committed.agg(F.max("batch_id")).first()[0] or 0) + 1
        pending = delivered.join(committed.select("file_name"), "file_name", "left_anti")
        names = checkpointed(pending if files_per_batch is None else pending.orderBy("file_name").limit(files_per_batch))
        if names.isEmpty():
            break
        batch = checkpointed(distinct_lines(lines.join(names, "file_name", "left_semi")))
        attempt = uuid.uuid4().hex
        part = f"batch_id={next_id}/attempt={attempt}"
        _write_split(type_upload_lines(batch, keep_raw=True), f"{state_dir}/fact/{part}",
                     f"{state_dir}/quarantine/{part}", "errorifexists")
        # The manifest entry is the commit: written last, naming the attempt to read.  It is a single file, which
        # appears whole or not at all, and what a stopped attempt leaves behind doesn't stand in its way.
        (names.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append")
         .parquet(f"{state_dir}/manifest/batch_id={next_id}"))
        done += 1
    return loaded_fact(spark, state_dir, lines)


def loaded_fact(spark: SparkSession, state_dir: str, lines: DataFrame) -> DataFrame:
    """The fact rows of every committed batch (uncommitted leftovers are ignored)."""
    schema = type_upload_lines(lines.limit(0)).select(*LOADED_COLUMNS).schema
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()),
                           T.StructField("attempt", T.StringType())])
    committed = _committed(spark, state_dir).select("batch_id", "attempt").distinct()
    fact = stored_table(spark, f"{state_dir}/fact", schema)
    # One row per committed batch: bounded by the batch count, not the data.
    return fact.join(F.broadcast(committed), ["batch_id", "attempt"], "left_semi").select(*LOADED_COLUMNS)
