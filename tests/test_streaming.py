"""Streaming jobs: final tables equal batch answers, also across a restart."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
import star
from reference import diff, reference_sql, run_duckdb
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesstar.operators.quality import standardize_region_case
from salesstar.sources import schemas, tables
from salesstar.streaming import jobs as sj

SQL = reference_sql()


def expected(sql_name, data_root, folder):
    return run_duckdb(SQL[sql_name], f"{data_root}/{folder}")[1]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def arrivals(spark, data_root):
    """The odd fact as six arrival-ordered chunks."""
    fact = tables.order_lines(spark, f"{data_root}/odd")
    parts = fact.withColumn("_part", F.ntile(6).over(Window.orderBy("loaded_at", "order_id", "product_id")))
    return [parts.where(F.col("_part") == i).drop("_part").coalesce(1) for i in range(1, 7)]


def run_twice(spark, arrivals, start, scratch):
    """Deliver three chunks and drain, then deliver three more into the same folder and resume."""
    landing = f"{scratch}/landing"
    for delivery in (arrivals[:3], arrivals[3:]):
        for chunk in delivery:
            chunk.write.mode("append").parquet(landing)
        lines = sj.read_stream(spark, landing, schemas.ORDER_LINES, max_files_per_trigger=1)
        queries = start(lines, f"{scratch}/out", f"{scratch}/checkpoint")
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def test_monthly_sales_across_restart(spark, data_root, arrivals, scratch):
    run_twice(spark, arrivals, sj.start_monthly_sales, scratch)
    got = sj.latest_rows(spark, f"{scratch}/out", sj.MONTHLY_SALES, ["sales_month"])
    problem = diff(rows(got), expected("stream_monthly_sales", data_root, "odd"))
    assert not problem, problem


def test_line_dedupe_across_restart(spark, data_root, arrivals, scratch):
    run_twice(spark, arrivals, sj.start_line_dedupe, scratch)
    got = spark.read.schema(schemas.ORDER_LINES).parquet(f"{scratch}/out")
    problem = diff(rows(got), expected("stream_line_dedupe", data_root, "odd"))
    assert not problem, problem


def test_return_lines_across_restart(spark, data_root, arrivals, scratch):
    run_twice(spark, arrivals, sj.start_return_lines, scratch)
    got = spark.read.schema(schemas.ORDER_LINES).parquet(f"{scratch}/out")
    problem = diff(rows(got), expected("stream_return_lines", data_root, "odd"))
    assert not problem, problem


def test_customer_tiers_across_restart(spark, data_root, arrivals, scratch):
    run_twice(spark, arrivals, sj.start_customer_tiers, scratch)
    got = sj.customer_tiers_table(spark, f"{scratch}/out")
    problem = diff(rows(got), expected("stream_customer_tiers", data_root, "odd"))
    assert not problem, problem


def test_monthly_close_across_restart(spark, data_root, arrivals, scratch):
    late = f"{scratch}/late"
    run_twice(spark, arrivals, lambda lines, out, cp: sj.start_monthly_close(lines, out, late, cp), scratch)
    got = sj.monthly_close_table(spark, f"{scratch}/out", late, spark.read.parquet(late).schema)
    problem = diff(rows(got), expected("stream_monthly_close", data_root, "odd"))
    assert not problem, problem
    # A month's closed total is emitted once, after which it is never updated again.
    closed = spark.read.parquet(f"{scratch}/out_closed").groupBy("sales_month").count()
    assert closed.where("count > 1").count() == 0
    assert closed.count() > 0


def test_replayed_batch_is_read_once(spark, scratch):
    from salesstar.streaming.sinks import Changelog, one_attempt_per_batch

    sink = Changelog(f"{scratch}/log")
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sink(batch, 0)
    sink(batch, 0)  # a restart replays batch 0 after its first write finished
    sink(batch.where("k = 'a'"), 1)
    log = spark.read.schema("k string, v int, batch_id long, attempt string").parquet(f"{scratch}/log")
    assert log.count() == 5
    assert one_attempt_per_batch(log).count() == 3


def test_compacted_changelog_reads_the_same(spark, data_root, arrivals, scratch):
    from salesstar.streaming.sinks import compact_changelog

    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for i, delivery in enumerate((arrivals[:3], arrivals[3:])):
        for chunk in delivery:
            chunk.write.mode("append").parquet(landing)
        lines = sj.read_stream(spark, landing, schemas.ORDER_LINES, max_files_per_trigger=1)
        sj.start_monthly_sales(lines, out, cp).awaitTermination()
        if i == 0:
            covered = compact_changelog(spark, out, sj.MONTHLY_SALES, ["sales_month"])
            assert covered is not None
    got = sj.latest_rows(spark, out, sj.MONTHLY_SALES, ["sales_month"])
    problem = diff(rows(got), expected("stream_monthly_sales", data_root, "odd"))
    assert not problem, problem
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*batch_id#\d+L > {covered}\)", plan), plan
    again = compact_changelog(spark, out, sj.MONTHLY_SALES, ["sales_month"])
    assert again > covered
    problem = diff(rows(sj.latest_rows(spark, out, sj.MONTHLY_SALES, ["sales_month"])),
                   expected("stream_monthly_sales", data_root, "odd"))
    assert not problem, problem


def test_half_written_snapshot_hides_no_rows(spark, scratch):
    from salesstar.streaming.sinks import Changelog, compact_changelog, latest_rows, snapshot_root

    schema = spark.createDataFrame([], "k string, v int").schema
    log = Changelog(f"{scratch}/log")
    log(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    assert compact_changelog(spark, log.path, schema, ["k"]) == 0
    log(spark.createDataFrame([("b", 3), ("c", 4)], schema), 1)
    # A write that died after one of its files: newer than the complete snapshot, but without b and c.
    spark.createDataFrame([("a", 1)], schema).write.parquet(f"{snapshot_root(log.path)}/upto=1/attempt=9")
    current = [("a", 1), ("b", 3), ("c", 4)]
    assert sorted(map(tuple, latest_rows(spark, log.path, schema, ["k"]).collect())) == current
    assert compact_changelog(spark, log.path, schema, ["k"]) == 1
    assert sorted(map(tuple, latest_rows(spark, log.path, schema, ["k"]).collect())) == current


def test_customer_tiers_with_rocksdb_state(spark, data_root, arrivals, scratch):
    from salesstar.session import LARGE_DATA_SETTINGS

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, LARGE_DATA_SETTINGS[key])
    try:
        run_twice(spark, arrivals, sj.start_customer_tiers, scratch)
    finally:
        spark.conf.set(key, before)
    got = sj.customer_tiers_table(spark, f"{scratch}/out")
    problem = diff(rows(got), expected("stream_customer_tiers", data_root, "odd"))
    assert not problem, problem


def test_lines_arriving_out_of_order_are_never_lost(spark, scratch):
    """Three deliveries, one with an arrival time years before the others, each drained on its own."""
    from datetime import date, datetime
    from decimal import Decimal

    def line(order, day, arrived):
        return order, day, "C-1", "P-1", Decimal("2.50"), arrived

    first = line("A", date(2023, 1, 5), datetime(2023, 1, 6))
    deliveries = [[first, line("B", date(2023, 1, 7), datetime(2023, 6, 1))],
                  [line("C", date(2023, 1, 9), datetime(2023, 1, 10)), first],
                  [line("D", date(2023, 5, 30), datetime(2023, 6, 2))]]
    for rows_in in deliveries:
        spark.createDataFrame(rows_in, schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = sj.read_stream(spark, f"{scratch}/in", schemas.ORDER_LINES)
        sj.start_line_dedupe(source, f"{scratch}/distinct", f"{scratch}/c1").awaitTermination()
        for query in sj.start_monthly_close(source, f"{scratch}/totals", f"{scratch}/late", f"{scratch}/c2"):
            query.awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(f"{scratch}/distinct").collect()) == ["A", "B", "C", "D"]
    table = sj.monthly_close_table(spark, f"{scratch}/totals", f"{scratch}/late", spark.read.parquet(f"{scratch}/late").schema)
    assert sorted((r.sales_month.month, r.on_time_lines, r.late_lines) for r in table.collect()) == [(1, 3, 1), (5, 1, 0)]
    assert [(r.sales_month.month, r.on_time_lines) for r in sj.closed_books(spark, f"{scratch}/totals").collect()] == [(1, 1)]


def test_corrected_dashboard_across_restart(spark, data_root, arrivals, scratch):
    base = f"{data_root}/odd"
    customers = standardize_region_case(tables.customers(spark, base))
    # Newest lines first, so that versions also arrive after the one that replaces them.
    run_twice(spark, arrivals[::-1], lambda lines, out, checkpoint: sj.start_corrected_dashboard(
        lines, tables.products(spark, base), customers, out, checkpoint), scratch)
    problem = diff(rows(sj.corrected_dashboard_table(spark, f"{scratch}/out")),
                   expected("stream_corrected_dashboard", data_root, "odd"))
    assert not problem, problem


def test_corrected_line_leaves_its_old_cell(spark, scratch):
    """A line sent again for another customer moves to that customer's region; the old cell goes."""
    def arrive(second, customer, amount):
        line = ("O1", date(2024, 1, 1), customer, "P1", amount and Decimal(amount), datetime(2024, 1, 1, 0, 0, second))
        spark.createDataFrame([line], schemas.ORDER_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        lines = sj.read_stream(spark, f"{scratch}/in", schemas.ORDER_LINES)
        sj.start_corrected_dashboard(lines, star.products(spark), star.customers(spark), f"{scratch}/out",
                                     f"{scratch}/checkpoint").awaitTermination()
        return rows(sj.corrected_dashboard_table(spark, f"{scratch}/out"))

    assert arrive(5, "C1", "10.00") == [("Tech", "West", Decimal("10.00"), 1)]
    assert arrive(4, "C7", "99.00") == [("Tech", "West", Decimal("10.00"), 1)]
    assert arrive(6, "C3", None) == [("Tech", "East", None, 1)]
    assert arrive(7, "C3", "7.50") == [("Tech", "East", Decimal("7.50"), 1)]


def test_lines_of_a_state_row_are_merged_in_linear_work(monkeypatch):
    """A row that gets many batches of lines sorts each line a few times, not once per batch."""
    import pandas as pd

    from salesstar.streaming import corrections

    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    handled, whole = [], corrections._sorted_versions
    monkeypatch.setattr(corrections, "GATHERED_LINES", 10)
    monkeypatch.setattr(corrections, "_sorted_versions", lambda t, *more: handled.append(len(t)) or whole(t, *more))

    def frames(day):
        for start in range(0, 2000, 10):
            yield pd.DataFrame([(f"O{i}", "P", day, 100 + i, None, None) for i in range(start, start + 10)], columns=corrections.LINE.names)

    state = State()
    assert sum(len(f) for f in corrections._replace((1,), frames("2024-01-02"), state)) == 2000
    assert sum(handled) < 6 * 2000
    assert list(corrections._replace((1,), frames("2024-01-02"), state)) == []
    assert list(corrections._replace((1,), frames("2024-01-01"), state)) == []
    changed = pd.concat(corrections._replace((1,), frames("2024-01-03"), state))
    assert len(changed) == 4000 and changed["cents"].sum() == 0 and changed["lines"].sum() == 0
