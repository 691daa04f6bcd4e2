"""Cleaning, refreshing and comparing periods, on small stars with values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import star
from pyspark.sql import functions as F

from salesstar.operators import dashboard, products, quality, regions
from salesstar.plans import cleaning, load, storage, suite
from salesstar.sources import schemas

CUSTOMER = schemas.CUSTOMERS


def rows(df):
    return {tuple(r) for r in df.collect()}


def customers(spark, *states_and_regions):
    return spark.createDataFrame([(f"C{i}", None, None, None, s, r) for i, (s, r) in enumerate(states_and_regions)], CUSTOMER)


def changes(spark, *found):
    return spark.createDataFrame([(i, c, at, None, None, None, None, r) for i, c, at, r in found], schemas.CUSTOMER_UPDATES)


def uploads(spark, *lines):
    return spark.createDataFrame(lines, schemas.LINE_UPLOADS)


def test_a_state_takes_the_region_of_most_of_its_customers(spark):
    table = customers(spark, ("Ohio", "east"), ("Ohio", " EAST "), ("Ohio", "West"), ("Ohio", None), ("Iowa", "West"),
                      ("Iowa", "North"), ("Utah", " "), (None, "south"), ("Maine", "B"), ("Maine", "A"))
    once = quality.consolidate_regions(table)
    got = {r.customer_id: r.region for r in once.collect()}
    # Iowa's tie goes to West, which has more customers overall; Maine's to the first letter.
    assert got == {"C0": "East", "C1": "East", "C2": "East", "C3": "East", "C4": "West", "C5": "West", "C6": None,
                   "C7": "South", "C8": "A", "C9": "A"}
    assert rows(quality.consolidate_regions(once)) == rows(once)


def test_past_orders_stay_in_the_region_of_their_day(spark):
    moved = changes(spark, (1, "C1", datetime(2023, 1, 20, 18), "north"), (2, "C1", datetime(2023, 2, 14, 23), None),
                    (2, "C1", datetime(2023, 2, 14, 23), None), (3, "C9", datetime(2023, 1, 1), "Far"))
    lines = spark.createDataFrame([("O1", date(2023, 1, 19), "C1", "P1", D("1"), None), ("O2", date(2023, 1, 20), "C1", "P1", D("2"), None),
                                   ("O3", date(2023, 2, 14), "C1", "P1", D("4"), None), ("O4", date(2023, 2, 1), "C9", "P1", None, None),
                                   ("O5", date(2023, 2, 1), "C8", "P1", D("8"), None), ("O6", None, "C1", "P1", D("16"), None)],
                                  schemas.ORDER_LINES)
    got = rows(regions.regional_sales_as_ordered(lines, star.customers(spark), moved))
    assert got == {("West", D("1.00"), 1), ("North", D("2.00"), 1), (None, D("4.00"), 1), ("Far", None, 1)}


def test_products_of_one_order_pair_up_once(spark):
    lines = [("O1", "A"), ("O1", "A"), ("O1", "B"), ("O2", "A"), ("O2", "B"), ("O2", "C"), ("O3", "D"), ("O4", "A"), ("O4", None), (None, "A")]
    got = rows(products.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")))
    assert got == {("A", "B", 2, 2 * 4 / (3 * 2)), ("A", "C", 1, 4 / 3), ("B", "C", 1, 4 / 2)}


def test_period_beside_the_year_before_reads_only_its_months(spark):
    assert dashboard.year_earlier(date(2024, 2, 29)) == date(2023, 2, 28)
    days = [(date(2024, 2, 29), "3"), (date(2024, 2, 28), "100"), (date(2023, 2, 28), "2"), (date(2023, 3, 2), "50"), (None, "9")]
    lines = spark.createDataFrame([(f"O{i}", d, "C1", "P1", D(a), None) for i, (d, a) in enumerate(days)], schemas.ORDER_LINES)
    stored = storage.layout_by_date(lines)
    found = dashboard.period_sales_comparison(stored, star.products(spark), star.customers(spark), date(2024, 2, 29), date(2024, 3, 1))
    assert rows(found) == {("Tech", "West", D("3.00"), D("2.00"), 0.5)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "sales_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_text_load_counts_misfits_and_writes_nothing(spark, scratch):
    clients = star.customers(spark).where(F.col("region").isNotNull())
    good = ("f", 1, " O1 ", "2023-01-05", "C1", "P1", "12.345")
    bad = [("f", 2, "O2", "2023-02-30", "C1", "P1", "1"), ("f", 3, "O3", None, " ", "P1", "abc"), ("f", 3, "O3", None, " ", "P1", "abc"),
           ("f", 4, "O4", "", "C1", "P99", "12.50\r")]
    failed = load.load_star_from_text(spark, clients, star.products(spark), uploads(spark, good, *bad), f"{scratch}/bad")
    assert rows(failed) == {("type_order_date", "order_lines", 1), ("type_sales", "order_lines", 2), ("fk_product", "order_lines", 1)}
    assert not (storage_exists(spark, f"{scratch}/bad/sales"))
    assert load.load_star_from_text(spark, clients, star.products(spark), uploads(spark, good), f"{scratch}/good").count() == 0
    assert rows(spark.read.parquet(f"{scratch}/good/sales")) == {("O1", date(2023, 1, 5), "C1", "P1", D("12.35"))}


def storage_exists(spark, path):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def test_refresh_takes_in_uploads_and_moves(spark, scratch):
    sent = uploads(spark, ("uploads/2025-01-02/a", 1, "O1", "2023-01-05", "C1", "P1", "700"),
                   ("uploads/2025-01-02/a", 2, "O20", "2023-01-05", "C2", "P7", "5"), ("uploads/2025-01-02/a", 3, "O21", "soon", "C2", "P7", "5"))
    moved = changes(spark, (1, "C2", datetime(2024, 1, 1), "south"))
    boards = [cleaning.refresh_from_deliveries(star.sales(spark, dirty=True), sent, star.products(spark), star.customers(spark), moved,
                                               f"{scratch}/{run}") for run in "ab"]
    # O1's first line was delivered again with 700; C2 now counts in the south.
    assert rows(boards[0]) == rows(boards[1]) == {
        ("Tech", "West", D("1600.00"), 3), ("Tech", "South", D("100.00"), 1), ("Tech", "East", D("199.99"), 2),
        ("Home", None, D("900.00"), 1), ("Home", "South", D("-45.00"), 2), ("Home", "North-East", D("10.01"), 1)}
    held = spark.read.parquet(f"{scratch}/a/judged_lines").where("not passed")
    assert {r.reason for r in held.collect()} == {"unknown_product", "unknown_customer", "null_customer_id", "null_order_date", "null_sales"}


def test_reports_from_clean_lines_agree_on_their_total(spark, data_root):
    found = {r.report_name: r for r in suite.cleaned_report_suite(spark, f"{data_root}/odd").collect()}
    assert len(found) == 13
    totals = {found[n].control_total for n in ("regional_sales", "regional_concentration", "executive_dashboard", "region_monthly_share",
                                                      "cumulative_sales", "trend_report")}
    assert len(totals) == 1 and None not in totals
