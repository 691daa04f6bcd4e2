"""Streaming jobs.

Each ``start_*`` function starts a streaming query and returns it; the caller
picks the trigger (continuous micro-batches in production, ``availableNow`` to
drain what has arrived and stop).  Each job function of ``(spark, base_dir)``
drains the table once into fresh output and checkpoint folders and returns the
job's final table.

Sources read a folder (or glob) of Parquet files in the schema of the table,
taking at most ``max_files_per_trigger`` new files per micro-batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salesstar.functions.dates import month_close_time, month_start
from salesstar.functions.money import ratio
from salesstar.functions.tiers import HIGH_BOUND, MEDIUM_BOUND, value_tier
from salesstar.operators.changes import RECORD_COLUMNS
from salesstar.operators.dashboard import line_sums
from salesstar.operators.quality import standardize_region_case
from salesstar.session import new_output_path
from salesstar.sources import schemas, tables
from salesstar.sources.schemas import TOTAL
from salesstar.streaming.corrections import STATE_ROWS, line_changes, state_rows_for
from salesstar.streaming.sinks import Changelog, latest_rows, logged_rows

def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files in ``schema``, optionally capped per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(base_dir: str, name: str) -> str:
    """A glob naming one table of a base folder, usable as a streaming source path."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def _run(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- stateless pass-through ---------------------------------------------------

def start_return_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every return or cancellation line (sales below 0) to ``out``, exactly once."""
    returns = lines.where(F.col("sales") < 0)
    return _run(returns.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def start_line_dedupe(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct line once; drop redelivered identical copies.

    Every line passed on stays in the state store, so a line is recognised
    however late its copy comes and no line is lost for arriving out of order.
    The state grows with the distinct lines: use the RocksDB state store.
    """
    distinct = lines.select(*schemas.FACT_COLUMNS).dropDuplicates()
    return _run(distinct.writeStream.format("parquet").option("path", out), checkpoint, trigger)


# --- running aggregates ---------------------------------------------------------

MONTHLY_SALES = T.StructType([T.StructField("sales_month", T.DateType()),
                              T.StructField("line_count", T.LongType()),
                              T.StructField("monthly_sales", TOTAL)])


def start_monthly_sales(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep line counts and net sales per month, late lines included."""
    monthly = (lines.groupBy(month_start("order_date").alias("sales_month"))
               .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sales").cast(TOTAL).alias("monthly_sales")))
    return _run(monthly.writeStream.outputMode("update").foreachBatch(Changelog(out)), checkpoint, trigger)


class DashboardMerge:
    """``foreachBatch`` target keeping the dashboard as versions: previous version plus the batch's delta.

    A batch is summed like the executive dashboard.  The delta per (category, region) is added to the
    previous version (the latest version below this batch), with the count of
    known amounts kept so an all-NULL cell stays NULL.  Each attempt writes its
    own ``version=N/attempt=A`` folder; a replayed batch recomputes the same
    version from the same previous one.
    """

    def __init__(self, products: DataFrame, customers: DataFrame, out: str):
        self.products = products.select("product_id", "category")
        self.customers = customers.select("customer_id", "region")
        self.out = out.rstrip("/")

    def measures(self) -> dict[str, Column]:
        """What a row of a batch adds to its cell: amount, known amounts and lines."""
        return {"_sum": F.col("sales"), "_amounts": F.col("sales").isNotNull().cast("int"), "_lines": F.lit(1)}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = line_sums(batch, self.products, self.customers, **self.measures())
        previous = dashboard_versions(spark, self.out, before=batch_id, exactly=batch_id - 1)
        both = previous.unionByName(delta).groupBy("category", "region").agg(
            F.sum("_sum").cast(TOTAL).alias("_sum"), *[F.sum(c).cast("bigint").alias(c) for c in ("_amounts", "_lines")])
        both = both.where("_lines is null or _lines > 0")
        attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        both.write.mode("errorifexists").parquet(f"{self.out}/version={batch_id}/attempt={attempt}")


_DASHBOARD_STORED = T.StructType([T.StructField("category", T.StringType()),
                                  T.StructField("region", T.StringType()),
                                  T.StructField("_sum", TOTAL),
                                  T.StructField("_amounts", T.LongType()),
                                  T.StructField("_lines", T.LongType()),
                                  T.StructField("version", T.LongType()),
                                  T.StructField("attempt", T.StringType())])


def dashboard_versions(spark: SparkSession, out: str, before: int | None = None,
                       exactly: int | None = None) -> DataFrame:
    """The latest stored dashboard version (below ``before``), as running sums and amount counts.

    Micro-batch ids run one after another and every batch stores a version,
    so a batch's previous version is normally ``exactly`` its id minus one:
    that partition alone is read.  Without it, every version below
    ``before`` is considered.
    """
    try:
        stored = spark.read.schema(_DASHBOARD_STORED).parquet(out)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], _DASHBOARD_STORED).drop("version", "attempt")
        raise
    if exactly is not None and exactly >= 0:
        one = stored.where(F.col("version") == exactly)
        if one.select("attempt").limit(1).count():
            stored = one
    if before is not None:
        stored = stored.where(F.col("version") < before)
    # The version listing has one row per stored attempt, so it is tiny.
    latest = stored.groupBy("version", "attempt").count().orderBy(F.desc("version"), F.desc("attempt")).limit(1)
    return stored.join(F.broadcast(latest.select("version", "attempt")), ["version", "attempt"], "left_semi") \
        .drop("version", "attempt")


def dashboard_table(spark: SparkSession, out: str) -> DataFrame:
    """The current streaming dashboard: net sales per (category, region), NULL where no amount is known."""
    cur = dashboard_versions(spark, out)
    return cur.select("category", "region",
                      F.when(F.col("_amounts") > 0, F.col("_sum")).cast(TOTAL).alias("total_sales"))


def start_dashboard_totals(lines: DataFrame, products: DataFrame, customers: DataFrame, out: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep net sales per (category, region) as lines arrive.

    ``products`` and ``customers`` are static tables; pass customers after the
    region repair.  Lines without both matches are left out.  See
    :class:`DashboardMerge` for how each micro-batch is folded in.
    """
    sink = DashboardMerge(products, customers, out)
    return _run(lines.writeStream.foreachBatch(sink), checkpoint, trigger)


class ChangeMerge(DashboardMerge):
    """A dashboard kept from line changes, which also withdraw lines; cells left without lines go."""

    def measures(self) -> dict[str, Column]:
        return {"_sum": F.col("sales"), "_amounts": F.when(F.col("sales").isNotNull(), F.col("lines")).otherwise(0),
                "_lines": F.col("lines")}


def start_corrected_dashboard(lines: DataFrame, products: DataFrame, customers: DataFrame, out: str,
                              checkpoint: str, trigger: dict | None = None, state_rows: int = STATE_ROWS) -> StreamingQuery:
    """Keep net sales per (category, region) where a line that is sent again replaces its earlier version.

    Which version counts is settled as in
    :func:`~salesstar.operators.quality.deduplicate_order_lines`, so copies change
    nothing and the order of arrival doesn't matter in the end.
    """
    sink = ChangeMerge(products, customers, out)
    return _run(line_changes(lines, state_rows).writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def corrected_dashboard_table(spark: SparkSession, out: str) -> DataFrame:
    """The current corrected dashboard with the number of lines that count in each cell."""
    return dashboard_versions(spark, out).select(
        "category", "region", F.when(F.col("_amounts") > 0, F.col("_sum")).cast(TOTAL).alias("total_sales"),
        F.col("_lines").alias("line_count"))


CUSTOMER_RUNNING = T.StructType([T.StructField("customer_id", T.StringType()),
                                 T.StructField("line_count", T.LongType()),
                                 T.StructField("amount_sum", T.DecimalType(38, 2)),
                                 T.StructField("amount_count", T.LongType())])


def start_customer_tiers(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each buying customer's line count and exact amount sum and count.

    The tier is derived from these when the table is read (see
    :func:`customer_tiers_table`), so a customer can move up or down.
    """
    running = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sales").cast("decimal(38,2)").alias("amount_sum"),
                    F.count("sales").alias("amount_count")))
    return _run(running.writeStream.outputMode("update").foreachBatch(Changelog(out)), checkpoint, trigger)


def customer_tiers_table(spark: SparkSession, out: str, high=HIGH_BOUND, medium=MEDIUM_BOUND) -> DataFrame:
    """Current line count, mean line value and value tier per customer, from the stored running sums."""
    cur = latest_rows(spark, out, CUSTOMER_RUNNING, ["customer_id"])
    return cur.select("customer_id", "line_count",
                      ratio(F.col("amount_sum"), F.col("amount_count")).alias("avg_order_value"),
                      value_tier(F.col("amount_sum"), F.col("amount_count"), high, medium)
                      .alias("customer_segment_aov"))


LATEST_CHANGE = T.StructType([T.StructField("customer_id", T.StringType()),
                              *[T.StructField(c, T.StringType()) for c in RECORD_COLUMNS],
                              T.StructField("changed_at", T.TimestampNTZType()),
                              T.StructField("update_id", T.LongType())])


def start_customer_upserts(updates: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest change per customer as changes arrive.

    The latest is the greatest (changed_at, update_id); a max never lets an
    older late change replace a newer one, and redelivered copies change
    nothing.
    """
    latest = F.max(F.struct("changed_at", "update_id", *RECORD_COLUMNS)).alias("_c")
    merged = updates.groupBy("customer_id").agg(latest).select(
        "customer_id", *[F.col(f"_c.{c}").alias(c) for c in RECORD_COLUMNS], "_c.changed_at", "_c.update_id")
    return _run(merged.writeStream.outputMode("update").foreachBatch(Changelog(out)), checkpoint, trigger)


def upserted_customers(spark: SparkSession, customers: DataFrame, out: str) -> DataFrame:
    """The customer table: master rows without a change, plus every customer's latest change."""
    latest = latest_rows(spark, out, LATEST_CHANGE, ["customer_id"])
    untouched = customers.join(latest.select("customer_id"), "customer_id", "left_anti") \
        .withColumn("last_update_id", F.lit(None).cast("bigint"))
    changed = latest.select("customer_id", *RECORD_COLUMNS, F.col("update_id").alias("last_update_id"))
    return untouched.unionByName(changed)


# --- closing the books --------------------------------------------------------------

CLOSE_TOTALS = T.StructType([T.StructField("sales_month", T.DateType()),
                             T.StructField("on_time_lines", T.LongType()),
                             T.StructField("on_time_sales", TOTAL),
                             T.StructField("newest_arrival", T.TimestampNTZType())])


CLOSED_BOOKS = T.StructType(CLOSE_TOTALS.fields[:3])


class BookCloser:
    """``foreachBatch`` target storing running totals and publishing each month once it closes.

    A month closes when the newest arrival reaches its close time.  Its on-time
    total then goes to ``<out>_closed``, where it is never changed: lines that
    turn up later with an earlier arrival time only move the running totals.  A
    replayed batch publishes the same months again as another attempt of itself.
    """

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        Changelog(self.out)(batch, batch_id)
        spark = batch.sparkSession
        totals = latest_rows(spark, self.out, CLOSE_TOTALS, ["sales_month"])
        newest = totals.agg(F.max("newest_arrival").alias("_newest"))
        published = logged_rows(spark, f"{self.out}_closed", CLOSED_BOOKS).where(F.col("batch_id") < batch_id)
        due = totals.join(F.broadcast(newest)).where(month_close_time("sales_month") <= F.col("_newest"))
        Changelog(f"{self.out}_closed")(
            due.join(published, "sales_month", "left_anti").select(*CLOSED_BOOKS.names), batch_id)


def start_monthly_close(lines: DataFrame, out: str, late_out: str, checkpoint: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Close each month's books 30 days after month end, in arrival (``loaded_at``) time.

    A dated line is on time when it arrives before its month's close time.  One
    query keeps the on-time totals and the newest arrival of each month, in any
    order of arrival; a second one appends late lines to ``late_out``.  Returns
    both queries; :func:`closed_books` reads what was published for closed months.
    """
    dated = (lines.where(F.col("order_date").isNotNull())
             .withColumn("sales_month", month_start("order_date"))
             .withColumn("_close", month_close_time("sales_month")))
    on_time = F.col("loaded_at") < F.col("_close")
    totals = dated.groupBy("sales_month").agg(
        F.count(F.when(on_time, 1)).alias("on_time_lines"),
        F.sum(F.when(on_time, F.col("sales"))).cast(TOTAL).alias("on_time_sales"),
        F.max("loaded_at").alias("newest_arrival"))
    late = dated.where(~on_time).drop("_close")
    q1 = _run(totals.writeStream.outputMode("update").foreachBatch(BookCloser(out)), f"{checkpoint}/on_time", trigger)
    q2 = _run(late.writeStream.format("parquet").option("path", late_out), f"{checkpoint}/late", trigger)
    return [q1, q2]


def closed_books(spark: SparkSession, out: str) -> DataFrame:
    """On-time lines and sales of every closed month, as published when it closed."""
    return logged_rows(spark, f"{out.rstrip('/')}_closed", CLOSED_BOOKS).drop("batch_id")


def monthly_close_table(spark: SparkSession, out: str, late_out: str, late_schema: T.StructType) -> DataFrame:
    """Per month: on-time lines and sales, late lines and sales."""
    on_time = latest_rows(spark, out, CLOSE_TOTALS, ["sales_month"]).drop("newest_arrival")
    late = (spark.read.schema(late_schema).parquet(late_out).groupBy("sales_month")
            .agg(F.count(F.lit(1)).alias("late_lines"), F.sum("sales").cast(TOTAL).alias("late_sales")))
    return on_time.join(late, "sales_month", "left").select(
        "sales_month", "on_time_lines", "on_time_sales", F.coalesce("late_lines", F.lit(0)).alias("late_lines"), "late_sales")


# --- jobs of (spark, base_dir): drain the table once -------------------------------

def _drain(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream(spark, table_glob(base_dir, tables.ORDER_LINES), schemas.ORDER_LINES)


def stream_line_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once through the de-duplicating stream; the distinct lines passed on."""
    root = new_output_path(spark, "stream_line_dedupe")
    _drain(start_line_dedupe(_lines(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(schemas.ORDER_LINES).parquet(f"{root}/out")


def stream_return_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once through the returns stream; the return lines passed on."""
    root = new_output_path(spark, "stream_return_lines")
    _drain(start_return_lines(_lines(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(schemas.ORDER_LINES).parquet(f"{root}/out")


def stream_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once into the running monthly totals; the final totals."""
    root = new_output_path(spark, "stream_monthly_sales")
    _drain(start_monthly_sales(_lines(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    return latest_rows(spark, f"{root}/out", MONTHLY_SALES, ["sales_month"])


def stream_dashboard_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once into the streaming dashboard; the final dashboard."""
    root = new_output_path(spark, "stream_dashboard_totals")
    customers = standardize_region_case(tables.customers(spark, base_dir))
    _drain(start_dashboard_totals(_lines(spark, base_dir), tables.products(spark, base_dir), customers,
                                  f"{root}/out", f"{root}/checkpoint"))
    return dashboard_table(spark, f"{root}/out")


def stream_corrected_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once into the corrected dashboard; the final dashboard."""
    root = new_output_path(spark, "stream_corrected_dashboard")
    customers = standardize_region_case(tables.customers(spark, base_dir))
    rows = state_rows_for(tables.order_lines(spark, base_dir).count())
    _drain(start_corrected_dashboard(_lines(spark, base_dir), tables.products(spark, base_dir), customers,
                                     f"{root}/out", f"{root}/checkpoint", state_rows=rows))
    return corrected_dashboard_table(spark, f"{root}/out")


def stream_customer_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once through the running customer tiers; the final tiers."""
    root = new_output_path(spark, "stream_customer_tiers")
    _drain(start_customer_tiers(_lines(spark, base_dir), f"{root}/out", f"{root}/checkpoint"))
    return customer_tiers_table(spark, f"{root}/out")


def stream_customer_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the change feed once into the customer table; the final upserted table."""
    root = new_output_path(spark, "stream_customer_upserts")
    updates = read_stream(spark, table_glob(base_dir, tables.CUSTOMER_UPDATES), schemas.CUSTOMER_UPDATES)
    _drain(start_customer_upserts(updates, f"{root}/out", f"{root}/checkpoint"))
    return upserted_customers(spark, tables.customers(spark, base_dir), f"{root}/out")


def stream_monthly_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order lines once through the month close; on-time and late totals per month."""
    root = new_output_path(spark, "stream_monthly_close")
    lines = _lines(spark, base_dir)
    _drain(start_monthly_close(lines, f"{root}/out", f"{root}/late", f"{root}/checkpoint"))
    late_schema = T.StructType([*schemas.ORDER_LINES.fields, T.StructField("sales_month", T.DateType())])
    return monthly_close_table(spark, f"{root}/out", f"{root}/late", late_schema)
