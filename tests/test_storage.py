"""Written layouts, the checked load and the resumable upload load."""

import os
import re
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import star
from pyspark.sql import functions as F

from salesstar.operators.curve import curve_places
from salesstar.plans import ingest, load, storage, versions
from salesstar.sources import tables


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sorted_files(path, column):
    """Whether every file below ``path`` holds its rows by rising ``column``, NULLs first; and how many files there are."""
    files = [pq.ParquetFile(f).read(columns=[column]).column(0).to_pylist() for f in Path(path).rglob("*.parquet")]
    return all(f == sorted(f, key=lambda x: (x is not None, x)) for f in files), len(files)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_layout_by_product_round_trip_and_no_shuffle(spark, data_root, scratch):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    back = storage.layout_by_product(fact, buckets=4, path=f"{scratch}/by_product")
    assert multiset(back) == multiset(fact)
    in_order, files = sorted_files(f"{scratch}/by_product", "product_id")
    assert in_order and files >= 4
    agg = back.groupBy("product_id").agg(F.count(F.lit(1)))
    assert "Exchange" not in plan_of(agg)


def test_layout_by_customer_keeps_null_keys_together(spark, data_root, scratch):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    back = storage.layout_by_customer(fact, buckets=4, path=f"{scratch}/by_customer")
    assert multiset(back) == multiset(fact)
    assert sorted_files(f"{scratch}/by_customer", "customer_id")[0]
    per_bucket = (back.select("customer_id", F.spark_partition_id().alias("b"))
                  .groupBy("customer_id").agg(F.count_distinct("b").alias("buckets")))
    assert per_bucket.where(F.col("buckets") > 1).count() == 0


def test_layout_by_date_prunes_months(spark, data_root, scratch):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    back = storage.layout_by_date(fact, path=f"{scratch}/by_date")
    assert back.count() == fact.count()
    assert sorted_files(f"{scratch}/by_date", "order_date")[0]
    assert back.where(F.col("sales_month").isNull()).count() == fact.where(F.col("order_date").isNull()).count()
    month = back.where(F.col("sales_month") == F.lit("2021-03-01").cast("date"))
    scan = [line for line in plan_of(month).splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(sales_month" in scan and "= 2021-03-01)]" in scan
    expected = fact.where(F.trunc("order_date", "month") == F.lit("2021-03-01").cast("date")).count()
    assert month.count() == expected


def test_checked_load_writes_nothing_when_a_check_fails(spark, data_root, scratch):
    s = tables.read_star(spark, f"{data_root}/odd")
    target = f"{scratch}/star"
    failed = load.load_star_checked(spark, s.customers, s.products, s.sales, target)
    names = {r.check_name for r in failed.collect()}
    assert {"pk_order_line", "fk_product", "fk_customer"} <= names
    assert not os.path.exists(target)


def test_checked_load_writes_a_clean_star(spark, scratch):
    target = f"{scratch}/star"
    c, p, s = star.customers(spark), star.products(spark), star.sales(spark)
    failed = load.load_star_checked(spark, c, p, s, target)
    assert failed.count() == 0
    assert spark.read.parquet(f"{target}/sales").count() == s.count()
    assert spark.read.parquet(f"{target}/customers").count() == c.count()


def test_checked_load_counts_every_row_of_a_repeated_key(spark, scratch):
    s = star.sales(spark, dirty=True)
    got = {r.check_name: r.violation_count for r in load.star_checks(
        star.customers(spark), star.products(spark), s).collect()}
    assert got["pk_order_line"] == 2  # (O1, P1) is held by two rows
    assert got["not_null_order_line"] == 1
    assert got["fk_product"] == 1 and got["fk_customer"] == 1


def test_incremental_load_resumes_without_loss_or_repeats(spark, data_root, scratch):
    uploads = tables.line_uploads(spark, f"{data_root}/sf0.001")
    whole = ingest.incremental_upload_load(uploads, f"{scratch}/once", files_per_batch=3)
    state = f"{scratch}/stepwise"
    ingest.incremental_upload_load(uploads, state, files_per_batch=3, max_batches=1)
    ingest.incremental_upload_load(uploads, state, files_per_batch=3, max_batches=2)
    # A batch cut short after writing its lines but before committing: redone on resume.
    manifest = spark.read.parquet(f"{state}/manifest")
    next_id = manifest.agg(F.max("batch_id")).first()[0] + 1
    uploads.limit(5).select("file_name", "line_no").withColumn("order_id", F.lit("partial")) \
        .write.parquet(f"{state}/fact/batch_id={next_id}/attempt=dead")
    resumed = ingest.incremental_upload_load(uploads, state, files_per_batch=3)
    assert multiset(resumed) == multiset(whole)
    assert resumed.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    again = ingest.incremental_upload_load(uploads, state, files_per_batch=3)
    assert again.count() == whole.count()


def test_csv_star_reads_with_declared_types(spark, scratch):
    base = f"{scratch}/csv"
    star.sales(spark, dirty=True).write.option("header", True).csv(f"{base}/order_lines.csv")
    star.products(spark).write.option("header", True).csv(f"{base}/product_catalog.csv")
    star.customers(spark).write.option("header", True).csv(f"{base}/customer_master.csv")
    read = tables.read_star(spark, base, fmt="csv")
    assert read.sales.schema == star.sales(spark).schema
    assert multiset(read.sales) == multiset(star.sales(spark, dirty=True))
    assert multiset(read.customers) == multiset(star.customers(spark))


def test_next_in_group_splits_a_hot_group(spark):
    from pyspark.sql import Window

    from salesstar.operators.ordering import next_in_group
    # One group holds most rows, so the sort spreads it over several ranges.
    rows = ([("hot", i, i * 10) for i in range(3000)] + [(f"g{i % 7}", i, i) for i in range(200)]
            + [(None, i, -i) for i in range(1500)])
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(9)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep every range of the sort, as on large data
    try:
        ranges = (df.orderBy("g", "t").withColumn("r", F.spark_partition_id())
                  .where("g = 'hot'").select("r").distinct().count())
        null_ranges = (df.orderBy("g", "t").withColumn("r", F.spark_partition_id())
                       .where("g is null").select("r").distinct().count())
        got = multiset(next_in_group(df, "g", ["t"], ["t", "v"]))
    finally:
        spark.conf.set(key, before)
    w = Window.partitionBy("g").orderBy("t")
    expected = df.select("*", F.lead("t").over(w).alias("next_t"), F.lead("v").over(w).alias("next_v"))
    assert ranges > 1 and null_ranges > 1
    assert got == multiset(expected)


def test_global_running_total_across_ranges(spark):
    from decimal import Decimal

    from pyspark.sql import Window

    from salesstar.operators.ordering import global_running_total
    values = [(f"k{i:04d}", Decimal(i % 37) - 5 if i % 11 else None) for i in range(2500)]
    df = spark.createDataFrame(values, "k string, v decimal(20,2)").repartition(7)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # keep every range of the sort, as on large data
    try:
        got = multiset(global_running_total(df, [F.col("v").desc_nulls_first(), F.col("k")], "v"))
    finally:
        spark.conf.set(key, before)
    w = Window.orderBy(F.col("v").desc_nulls_first(), F.col("k"))
    expected = df.select("k", "v", F.row_number().over(w).cast("bigint").alias("position"),
                         F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(20,2)")
                         .alias("running_total"))
    assert got == multiset(expected)


def test_checked_load_registers_a_database(spark, scratch):
    import uuid

    database = f"star_{uuid.uuid4().hex[:8]}"
    c, p, s = star.customers(spark), star.products(spark), star.sales(spark)
    failed = load.load_star_checked(spark, c, p, s, f"{scratch}/star", database=database)
    assert failed.count() == 0
    assert multiset(spark.table(f"{database}.sales")) == multiset(s)
    assert spark.table(f"{database}.customers").count() == c.count()


def test_command_line_runs_a_job(data_root, scratch):
    import os
    import subprocess
    import sys

    out = f"{scratch}/cli"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "salesstar", "top_regions", f"{data_root}/sf0.001",
                           "--output", out, "--master", "local[2]"],
                          cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.exists(f"{out}/_SUCCESS")


def test_buckets_follow_the_size_of_the_table(spark, data_root):
    assert storage.buckets_for(5_000_000) == storage.FEWEST_BUCKETS
    assert storage.buckets_for(10 ** 12) == 932
    assert storage.buckets_for(10 ** 15) == storage.MOST_BUCKETS
    lines = tables.order_lines(spark, f"{data_root}/sf0.01")
    assert 0 < storage.estimated_bytes(lines) < 10 ** 8


def test_load_goes_on_after_a_stop_while_the_manifest_was_written(spark, data_root, scratch):
    uploads = spark.read.parquet(f"{data_root}/sf0.001/line_uploads.parquet")
    state = f"{scratch}/state"
    ingest.incremental_upload_load(uploads, state, files_per_batch=3, max_batches=1)
    # What a writer leaves that died before its file was complete.
    left = Path(f"{state}/manifest/batch_id=2/_temporary/0")
    left.mkdir(parents=True)
    resumed = ingest.incremental_upload_load(uploads, state, files_per_batch=3)
    whole = ingest.incremental_upload_load(uploads, f"{scratch}/once")
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))


def test_repeated_ingest_adds_nothing(spark, data_root, scratch):
    uploads = spark.read.parquet(f"{data_root}/sf0.001/line_uploads.parquet")
    first = uploads.where("line_no % 2 = 0")
    paths = f"{scratch}/fact", f"{scratch}/quarantine"
    once = sorted(map(repr, ingest.ingest_line_uploads(first, *paths).collect()))
    assert sorted(map(repr, ingest.ingest_line_uploads(first, *paths).collect())) == once
    everything = ingest.ingest_line_uploads(uploads, *paths)
    stored = spark.read.parquet(paths[0]).count() + spark.read.parquet(paths[1]).count()
    assert everything.count() == stored == uploads.select("file_name", "line_no").distinct().count()


def test_jobs_store_results_without_a_configured_folder(data_root, scratch):
    """A session of its own, as a plain installation starts it."""
    code = ("from salesstar.session import build_session; from salesstar.plans import jobs; import sys\n"
            "spark = build_session('local[2]', extra={'spark.sql.warehouse.dir': sys.argv[2]})\n"
            "assert jobs.layout_by_date(spark, sys.argv[1]).count() > 0\n"
            "print('stored', jobs.load_star_checked(spark, sys.argv[1]).count())")
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))} | {
        "SPARK_CONF_DIR": scratch, "PYTHONPATH": str(Path(storage.__file__).resolve().parents[2])}
    done = subprocess.run([sys.executable, "-c", code, f"{data_root}/odd", f"{scratch}/warehouse"], env=environment,
                          capture_output=True, text=True, timeout=300)
    assert "stored" in done.stdout, done.stderr[-2000:]


def test_layout_by_curve_prunes_by_every_column(spark, data_root, scratch):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    storage.layout_by_curve(fact, path=f"{scratch}/curve")
    files = [pq.read_table(f) for f in Path(f"{scratch}/curve").rglob("*.parquet")]
    assert len(files) == 64
    assert max(f.num_rows for f in files) < 2 * min(f.num_rows for f in files)
    for column in ("product_id", "customer_id", "order_date"):
        values = [set(f[column].to_pylist()) - {None} for f in files]
        distinct = set().union(*values)
        read = sum(min(v) <= x <= max(v) for v in values if v for x in distinct)
        assert read <= len(distinct) * len(files) / 2, column


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    places = curve_places(list(cells.T), levels=3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_layout_is_kept_while_the_fact_is_unchanged(spark, scratch):
    source = f"{scratch}/order_lines.parquet"
    star.sales(spark).write.parquet(source)

    def stored():
        back = storage.kept_layout_by_date(tables.order_lines(spark, scratch), source)
        return back.count(), {f for f in back.inputFiles()}

    rows, files = stored()
    assert stored() == (rows, files)
    star.sales(spark).limit(2).write.mode("append").parquet(source)
    more, others = stored()
    assert more == rows + 2 and not files & others


def test_versions_are_compared_by_slices_that_differ(spark, scratch):
    old = spark.createDataFrame([(i, "a", None) for i in range(200)], "id int, x string, y string")
    new = old.where("id != 7").withColumn("y", F.when(F.col("id") == 8, F.col("x"))).withColumn("x", F.when(F.col("id") != 8, F.col("x")))
    stored = [versions.store_version(t, ["id"], "ids", path=f"{scratch}/{i}") for i, t in enumerate((old, new))]
    assert versions.changed_rows(stored[0], stored[0], ["id"]).count() == 0
    found = versions.changed_rows(*stored, ["id"])
    assert multiset(found) == [(7, "removed", []), (8, "changed", ["x", "y"])]
    # Of 64 slices, each side reads only those of the two ids.
    assert len(set(re.findall(r"PartitionFilters: \[_slice#\d+ IN \(\d+,\d+\)\]", plan_of(found)))) == 2


def test_versions_are_compared_without_a_shuffle(spark, scratch):
    old = spark.range(500).selectExpr("id", "id % 7 as x")
    stored = [versions.store_version(t, ["id"], "ids", path=f"{scratch}/{i}") for i, t in enumerate((old, old.selectExpr("id", "x + 1 as x")))]
    # Larger than a broadcast, as far as Spark may tell.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = versions.changed_rows(*stored, ["id"])
        assert "Exchange" not in plan_of(found) and found.count() == 500
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
