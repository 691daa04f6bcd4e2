"""Laws of the reports, on the odd tables and on generated stars with a hot customer."""

from datetime import date, datetime
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reference import normalized
from salesstar.operators import products, quality, trends
from salesstar.sources import tables


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_last_cumulative_equals_grand_total(spark, data_root):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    last = trends.cumulative_sales(fact).collect()[-1].cumulative_sales
    assert last == fact.agg(F.sum("sales")).first()[0]


def test_matched_plus_orphans_are_all_lines(spark, data_root):
    star = tables.read_star(spark, f"{data_root}/odd")
    matched = star.sales.join(star.products, "product_id").count()
    assert matched + quality.orphan_products(star.sales, star.products).count() == star.sales.count()
    matched = star.sales.join(star.customers, "customer_id").count()
    assert matched + quality.orphan_customers(star.sales, star.customers).count() == star.sales.count()


def test_negative_rows_agree_with_summary(spark, data_root):
    fact = tables.order_lines(spark, f"{data_root}/odd")
    summary = quality.negative_sales_summary(fact).first()
    listed = quality.negative_sales_rows(fact)
    assert listed.count() == summary.negative_sales_count
    assert listed.agg(F.sum("sales")).first()[0] == summary.total_negative_value


def test_clean_quarantine_lines_are_the_dashboard_lines(spark, data_root):
    star = tables.read_star(spark, f"{data_root}/odd")
    tagged = quality.quarantine_order_lines(star.sales, star.products, star.customers)
    clean = tagged.where("reason is null")
    audit = quality.join_row_audit(star.sales, star.products, star.customers).first()
    dated = star.sales.join(star.products.select("product_id"), "product_id") \
        .join(star.customers.select("customer_id"), "customer_id") \
        .where("order_date is not null and sales is not null").count()
    assert clean.count() == dated
    assert tagged.count() == audit.fact_rows


amounts = st.one_of(st.none(), st.decimals(min_value=-500, max_value=2000, places=2, allow_nan=False))
line = st.tuples(st.integers(0, 30), st.integers(0, 5), st.sampled_from(["P1", "P2", "P3", "P9", None]),
                 st.integers(0, 40), amounts)
