"""Writing tables: plain versions, clustered layouts and the checked star load.

Every write goes to a fresh location (see :func:`salesstar.session.new_output_path`)
and the job returns the table read back from it, so callers see exactly what was
stored and downstream work starts from durable files, not from a long lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.functions.dates import month_start
from salesstar.operators.curve import place_of, slice_bounds
from salesstar.session import new_output_path, output_root


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new table version and return it read back with the same schema."""
    spark = df.sparkSession
    path = path or new_output_path(spark, name)
    write_parquet(df, path)
    return read_back(spark, path, df.schema)


# Stored bytes per bucket, and the numbers between which a table gets buckets (Spark allows no more).
BUCKET_BYTES = 1 << 30
FEWEST_BUCKETS, MOST_BUCKETS = 8, 100_000


def buckets_for(size: int) -> int:
    """Number of buckets for a table of ``size`` bytes."""
    return min(MOST_BUCKETS, max(FEWEST_BUCKETS, -(-size // BUCKET_BYTES)))


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's estimate of a table's size, from its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def write_bucketed(df: DataFrame, column: str, name: str, buckets: int | None = None,
                   path: str | None = None) -> DataFrame:
    """Store ``df`` in ``buckets`` buckets by ``column`` (by default as its size asks), sorted within each bucket.

    Later joins and aggregations on ``column`` with an equally bucketed side
    read it without a shuffle.  Every row with one key value (NULL included)
    lands in the same bucket, so a hot key makes one large bucket.

    The rows are first rebalanced by ``column`` into as many partitions as
    buckets -- the same hash as the bucket id, so a write task holds whole
    buckets -- and adaptive execution splits an oversized partition across
    several tasks and merges small ones.  Each bucket is then written as a
    few files, each sorted by ``column``, instead of one file per input task,
    and the hot bucket is written in parallel.  The table is registered in the
    session catalog under a unique name and read back from there.
    """
    spark = df.sparkSession
    buckets = buckets or buckets_for(estimated_bytes(df))
    path = path or new_output_path(spark, name)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.hint("rebalance", buckets, column).write.format("parquet").option("path", path)
     .bucketBy(buckets, column).sortBy(column).saveAsTable(table))
    return spark.table(table)


def layout_by_product(sales: DataFrame, buckets: int | None = None, path: str | None = None) -> DataFrame:
    """The fact bucketed and sorted by product id, read back."""
    return write_bucketed(sales, "product_id", "layout_by_product", buckets, path)


def layout_by_customer(sales: DataFrame, buckets: int | None = None, path: str | None = None) -> DataFrame:
    """The fact bucketed and sorted by customer id, read back."""
    return write_bucketed(sales, "customer_id", "layout_by_customer", buckets, path)


def layout_by_date(sales: DataFrame, path: str | None = None) -> DataFrame:
    """The fact partitioned by ``sales_month`` and sorted by date within a month, read back.

    A reader filtering on ``sales_month`` touches only the matching month
    folders; a filter on ``order_date`` alone does not prune folders, so add
    the month bound too.
    """
    spark = sales.sparkSession
    path = path or new_output_path(spark, "layout_by_date")
    dated = sales.withColumn("sales_month", month_start("order_date"))
    # Rebalancing by month gives each month to few write tasks (a large month is split by
    # adaptive execution), so a month folder holds a few files rather than one per input task.
    ordered = dated.hint("rebalance", "sales_month").sortWithinPartitions("sales_month", "order_date")
    write_parquet(ordered, path, ["sales_month"])
    return read_back(spark, path, dated.schema)


def files_digest(spark: SparkSession, path: str) -> str:
    """A text that changes when a file of the table at ``path`` is added, removed or rewritten.

    Lists the files on the executors without reading their content.
    """
    files = spark.read.format("binaryFile").load(path)
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return f"{found[0]}_{found[1]}"


def kept_layout_by_date(sales: DataFrame, source: str) -> DataFrame:
    """The fact as stored by :func:`layout_by_date`, stored again only if the files at ``source`` have changed.

    A one-row mark names the layout once it is complete, so a stopped write is
    never read and the next call stores it anew.
    """
    spark = sales.sparkSession
    root = f"{output_root(spark)}/salesstar/kept_layout_by_date/{files_digest(spark, source)}"
    try:
        mark = spark.read.schema("layout string").parquet(f"{root}/complete").agg(F.min("layout")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        mark = None
    if mark is None:
        mark = uuid.uuid4().hex
        stored = layout_by_date(sales, f"{root}/{mark}")
        spark.createDataFrame([(mark,)], "layout string").coalesce(1).write.mode("append").parquet(f"{root}/complete")
        return stored
    dated = sales.withColumn("sales_month", month_start("order_date"))
    return read_back(spark, f"{root}/{mark}", dated.schema)


# Stored bytes per file of the curve layout, and the fewest files it is cut into.
CURVE_FILE_BYTES = 256 << 20
FEWEST_CURVE_FILES = 64


def layout_by_curve(sales: DataFrame, files: int | None = None, path: str | None = None,
                    columns: Sequence[str] = ("product_id", "customer_id", "order_date")) -> DataFrame:
    """The fact stored once so that reads by any of ``columns`` skip most files, read back.

    Rows are ordered along a curve through all columns (see
    :mod:`salesstar.operators.curve`) and cut into files of similar row counts.
    Each file covers a small range of every column, which its Parquet statistics
    tell the reader.  The row number parts rows of one cell, exact copies
    included, so a hot key spreads over several files.
    """
    spark = sales.sparkSession
    path = path or new_output_path(spark, "layout_by_curve")
    files = files or max(FEWEST_CURVE_FILES, -(-estimated_bytes(sales) // CURVE_FILE_BYTES))
    place = place_of(columns, slice_bounds(sales, columns))
    placed = sales.select("*", place.alias("_place"), F.monotonically_increasing_id().alias("_row"))
    ordered = placed.repartitionByRange(files, "_place", "_row").sortWithinPartitions("_place")
    write_parquet(ordered.drop("_place", "_row"), path)
    return read_back(spark, path, sales.schema)
