"""Reports on a small hand-built star, with values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

import star
from pyspark.sql import functions as F

from salesstar.operators import changes
from salesstar.operators import dashboard, products, quality, regions, trends
from salesstar.sources import schemas


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_products_merges_shared_names_and_breaks_ties(spark):
    got = rows(products.top_products(star.sales(spark), star.products(spark), n=4))
    assert got == [("Phone", "Tech", D("1000.00")), ("Chair", "Home", D("860.01")),
                   ("Printer", "Tech", D("500.00")), ("Cable", "Tech", D("100.00"))]


def test_top_products_per_category_keeps_ties(spark):
    got = rows(products.top_products_per_category(star.sales(spark), star.products(spark)))
    assert [(c, n) for c, n, _ in got] == [("Home", "Chair"), ("Tech", "Phone"), ("Tech", "Printer"),
                                           ("Tech", "Cable"), ("Tech", "Mouse")]


def test_regional_sales_is_case_sensitive(spark):
    got = rows(regions.regional_sales(star.sales(spark), star.customers(spark)))
    assert got == [("West", D("1550.00")), (None, D("900.00")), ("East", D("100.00")),
                   ("east", D("99.99")), ("north-east", D("10.01"))]


def test_top_regions_null_region_uses_a_slot(spark):
    assert rows(regions.top_regions(star.sales(spark), star.customers(spark))) == [("West", D("1550.00"))]


def test_executive_dashboard_cells(spark):
    got = set(rows(dashboard.executive_dashboard(star.sales(spark), star.products(spark), star.customers(spark))))
    assert got == {("Tech", "West", D("1600.00")), ("Tech", "East", D("100.00")), ("Tech", "east", D("99.99")),
                   ("Home", None, D("900.00")), ("Home", "West", D("-50.00")), ("Home", "north-east", D("10.01"))}


def test_mom_growth_skips_missing_month(spark):
    got = {m: round(g, 6) for m, _, g in rows(trends.mom_growth(star.sales(spark)))}
    assert got == {date(2023, 2, 1): -0.454545, date(2023, 4, 1): 0.6}


def test_region_monthly_share_can_be_negative(spark):
    got = {(m, r): p for m, r, _, _, p in rows(regions.region_monthly_share(star.sales(spark), star.customers(spark)))}
    assert got == {(date(2023, 1, 1), "West"): D("90.91"), (date(2023, 1, 1), "East"): D("9.09"),
                   (date(2023, 2, 1), "West"): D("100.00"), (date(2023, 4, 1), None): D("93.75"),
                   (date(2023, 4, 1), "east"): D("10.42"), (date(2023, 4, 1), "north-east"): D("1.04"),
                   (date(2023, 4, 1), "West"): D("-5.21")}


def test_region_monthly_share_order(spark):
    got = rows(regions.region_monthly_share(star.sales(spark), star.customers(spark)))
    assert [r for _, r, *_ in got] == ["West", "East", "West", None, "east", "north-east", "West"]


def test_cumulative_sales_has_no_row_for_empty_month(spark):
    got = rows(trends.cumulative_sales(star.sales(spark)))
    assert got == [(date(2023, 1, 1), D("1100.00"), D("1100.00")), (date(2023, 2, 1), D("600.00"), D("1700.00")),
                   (date(2023, 4, 1), D("960.00"), D("2660.00"))]


def test_product_concentration(spark):
    got = rows(products.product_concentration(star.sales(spark), star.products(spark), n=2))
    assert got == [(D("1860.01"), D("2660.00"), D("69.93"))]


def test_regional_concentration_counts_null_region(spark):
    got = dict((r, p) for r, _, p in rows(regions.regional_concentration(star.sales(spark), star.customers(spark))))
    assert got == {"West": D("58.27"), None: D("33.83"), "East": D("3.76"), "east": D("3.76"),
                   "north-east": D("0.38")}


def test_region_frequency_hides_single_spellings(spark):
    assert rows(quality.region_frequency(star.customers(spark))) == [("West", 2)]


def test_audits_on_dirty_lines(spark):
    s, p, c = star.sales(spark, dirty=True), star.products(spark), star.customers(spark)
    assert rows(quality.duplicate_key_count(s)) == [(1,)]
    assert rows(quality.null_key_count(s)) == [(2,)]
    assert sorted(r.order_id for r in quality.orphan_products(s, p).collect()) == ["O12", "O9"]
    assert sorted(r.order_id for r in quality.orphan_customers(s, c).collect()) == ["O10", "O11"]
    assert rows(quality.negative_sales_summary(s)) == [(1, D("-50.00"))]
    assert quality.drop_incomplete_rows(s).count() == 12
    assert rows(quality.join_row_audit(s, p, c)) == [(16, 14, 12, 7)]


def test_no_returns_gives_zero_and_null(spark):
    s = star.sales(spark).where(F.col("sales") >= 0)
    assert rows(quality.negative_sales_summary(s)) == [(0, None)]


def _lines(spark, rows):
    from datetime import datetime

    from salesstar.sources import schemas
    return spark.createDataFrame(
        [(o, date.fromisoformat(d), c, p, D(a), datetime(2024, 1, 1)) for o, d, c, p, a in rows], schemas.ORDER_LINES)


def test_zero_month_gives_null_growth_but_keeps_the_row(spark):
    s = _lines(spark, [("O1", "2023-01-05", "C1", "P1", "10.00"), ("O2", "2023-02-05", "C1", "P1", "5.00"),
                       ("O3", "2023-02-06", "C1", "P1", "-5.00"), ("O4", "2023-03-01", "C1", "P1", "7.00")])
    got = {m: g for m, _, g in rows(trends.mom_growth(s))}
    assert got == {date(2023, 2, 1): -1.0, date(2023, 3, 1): None}


def test_zero_company_month_gives_null_shares(spark):
    s = _lines(spark, [("O1", "2023-01-05", "C1", "P1", "10.00"), ("O2", "2023-01-06", "C3", "P1", "-10.00")])
    got = rows(regions.region_monthly_share(s, star.customers(spark)))
    assert [r[-1] for r in got] == [None, None]
    assert all(r[3] == D("0.00") for r in got)


def test_region_growth_starts_anew_in_each_region(spark):
    got = regions.region_mom_growth(star.sales(spark), star.customers(spark)).where("region = 'West'")
    # West: 1000 in January, 100 + 500 in February, a return of 50 in April.
    assert sorted((r.sales_month.month, r.monthly_sales, r.mom_growth_rate) for r in got.collect()) == [
        (1, D("1000.00"), None), (2, D("600.00"), -0.4), (4, D("-50.00"), -650 / 600)]


def test_latest_version_of_a_line_wins(spark):
    early, late = datetime(2023, 1, 1), datetime(2023, 1, 2)
    day = date(2022, 12, 31)
    lines = spark.createDataFrame(
        [("A", day, "C1", "P1", D("9.00"), early), ("A", day, "C1", "P1", D("5.00"), late),  # corrected downwards
         ("A", day, "C1", "P2", D("1.00"), early), ("A", day, "C1", "P2", D("1.00"), early),  # repeated
         ("B", day, "C1", "P1", None, late), ("B", day, "C1", "P1", D("2.00"), late),  # a tie: the known amount
         ("B", day, "C1", None, D("7.00"), late)],  # no product
        schemas.ORDER_LINES)
    got = quality.deduplicate_order_lines(lines).select("order_id", "product_id", "sales", "loaded_at")
    assert sorted(rows(got)) == [("A", "P1", D("5.00"), late), ("A", "P2", D("1.00"), early), ("B", "P1", D("2.00"), late)]


def test_latest_change_replaces_the_whole_customer(spark):
    def change(update_id, customer_id, day, name, region):
        return {"update_id": update_id, "customer_id": customer_id, "changed_at": datetime(2023, 1, day),
                "customer_name": name, "region": region}

    updates = spark.createDataFrame(
        [change(1, "C1", 5, "Ann", None), change(2, "C1", 3, "Old", "East"),  # delivered late
         change(3, "C3", 1, "Bo", "West"), change(4, "C3", 1, "Bob", "West"),  # same moment: the greater id
         change(4, "C3", 1, "Bob", "West"), change(5, "C99", 1, "New", "South")], schemas.CUSTOMER_UPDATES)
    got = {r.customer_id: (r.customer_name, r.region, r.last_update_id)
           for r in changes.apply_customer_updates(star.customers(spark), updates).collect()}
    assert len(got) == 8
    assert (got["C1"], got["C3"], got["C99"]) == (("Ann", None, 1), ("Bob", "West", 4), ("New", "South", 5))
    assert got["C2"] == (None, "West", None)
