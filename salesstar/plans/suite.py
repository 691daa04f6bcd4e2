"""The report suite: repair regions, then produce and write every business report in one run.

Reports that only sum amounts read two shared tables, written once: net sales per
product and month, and per customer and month.  Their rows stand in for lines
(the month's first day as ``order_date``), and their number doesn't grow with
the number of orders.  The customer reports read a shared table of per-customer
metrics, also written once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.functions.dates import month_start
from salesstar.operators import customers as cust
from salesstar.operators import dashboard, products, quality, regions, trends
from salesstar.plans import cleaning, storage
from salesstar.session import new_output_path
from salesstar.sources import tables
from salesstar.sources.schemas import TOTAL

LISTING = T.StructType([T.StructField("report_name", T.StringType()),
                        T.StructField("row_count", T.LongType()),
                        T.StructField("control_total", TOTAL)])


def monthly_totals(sales: DataFrame, key: str) -> DataFrame:
    """Net sales per ``key`` and month, shaped like the fact; amounts that are all NULL keep a NULL sum."""
    return sales.groupBy(key, month_start("order_date").alias("order_date")).agg(F.sum("sales").alias("sales"))


def write_reports(fact: DataFrame, catalog: DataFrame, repaired: DataFrame, out_dir: str,
                  parallel_writes: int = 4) -> DataFrame:
    """Write every report as a table ``out_dir/<report_name>`` and list them.

    ``control_total`` is the sum of a report's first column of money totals, NULL
    if it has none.
    """
    spark = fact.sparkSession
    by_product = storage.write_version(monthly_totals(fact, "product_id"), "", f"{out_dir}/_product_months")
    by_customer = storage.write_version(monthly_totals(fact, "customer_id"), "", f"{out_dir}/_customer_months")
    # Per-customer metrics, the NULL customer included, feed both customer reports.
    metrics = storage.write_version(cust.customer_metrics(fact, include_null=True), "", f"{out_dir}/_customer_metrics")
    reports = {
        "top_products": products.top_products(by_product, catalog),
        "top_products_per_category": products.top_products_per_category(by_product, catalog),
        "product_concentration": products.product_concentration(by_product, catalog),
        "regional_sales": regions.regional_sales(by_customer, repaired),
        "top_regions": regions.top_regions(by_customer, repaired),
        "regional_concentration": regions.regional_concentration(by_customer, repaired),
        "executive_dashboard": dashboard.executive_dashboard(fact, catalog, repaired),
        "region_monthly_share": regions.region_monthly_share(by_customer, repaired),
        "mom_growth": trends.mom_growth(by_product),
        "cumulative_sales": trends.cumulative_sales(by_product),
        "trend_report": trends.trend_report(by_product).drop("_prev"),
        "customer_tier_counts": cust.tier_counts_from_metrics(metrics),
        "customer_segmentation_report": cust.segmentation_from_metrics(metrics),
    }

    def write(item):
        name, df = item
        written = storage.write_version(df, name, f"{out_dir}/{name}")
        money = [f.name for f in df.schema.fields if f.dataType == TOTAL]
        total = F.sum(money[0]).cast(TOTAL) if money else F.lit(None).cast(TOTAL)
        return name, *written.agg(F.count(F.lit(1)), total).first()

    # Reports are independent jobs; submitting a few at once keeps the cluster busy
    # while each small report waits on its final stage.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = list(pool.map(write, reports.items()))
    return spark.createDataFrame(written, LISTING)


def report_suite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report under ``out_dir`` (a fresh folder by default) from the fact as delivered; list them."""
    out_dir = out_dir or new_output_path(spark, "report_suite")
    repaired = storage.write_version(quality.standardize_region_case(tables.customers(spark, base_dir)),
                                     "customers_repaired", f"{out_dir}/customers_repaired")
    return write_reports(tables.order_lines(spark, base_dir), tables.products(spark, base_dir), repaired, out_dir)


def cleaned_report_suite(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report suite from clean lines: repeated, incomplete and unmatched ones are removed first."""
    out_dir = out_dir or new_output_path(spark, "cleaned_report_suite")
    star = tables.read_star(spark, base_dir)
    repaired = storage.write_version(quality.standardize_region_case(star.customers),
                                     "customers_repaired", f"{out_dir}/customers_repaired")
    clean, _ = cleaning.clean_lines(star.sales, star.products, repaired, out_dir)
    return write_reports(clean, star.products, repaired, out_dir)
