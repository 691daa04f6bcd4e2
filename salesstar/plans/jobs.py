"""Jobs: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the tables as ``<name>.parquet`` (see
:mod:`salesstar.sources.tables`).  Reports read customers through the region
repair, as every report of the project does.  Jobs that store a result write it
to a fresh folder under the session's shared output folder and return the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.operators import (approx, behaviour, changes, clusters, coherent, constraints, customers, dashboard, id_repair,
                                 products, quality, regions, trends)
from salesstar.plans import cleaning, dimensions, ingest, load, storage, suite, versions
from salesstar.session import new_output_path
from salesstar.sources import tables
from salesstar.sources import uploads as upload_rules


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.order_lines(spark, base_dir)


def _repaired_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.standardize_region_case(tables.customers(spark, base_dir))


# --- constraints and audits -------------------------------------------------

def primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line keys (order, product) held by more than one row, with their row counts."""
    return constraints.primary_key_violations(_fact(spark, base_dir))


def not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines missing an order id or a product id, the two required values."""
    return constraints.not_null_violations(_fact(spark, base_dir))


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose product or customer id has no dimension row, one row per broken constraint."""
    star = tables.read_star(spark, base_dir)
    return constraints.foreign_key_violations(star.sales, star.products, star.customers)


def type_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field of the raw uploaded lines, the values that do not fit the declared type."""
    return upload_rules.type_violations(tables.line_uploads(spark, base_dir))


def duplicate_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus order lines: complete (order, product) keys minus distinct ones."""
    return quality.duplicate_key_count(_fact(spark, base_dir))


def null_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines missing a product id or a customer id."""
    return quality.null_key_count(_fact(spark, base_dir))


def orphan_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose product id matches no product, NULL ids included."""
    return quality.orphan_products(_fact(spark, base_dir), tables.products(spark, base_dir))


def orphan_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose customer id matches no customer, NULL ids included."""
    return quality.orphan_customers(_fact(spark, base_dir), tables.customers(spark, base_dir))


def region_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per exact region spelling used at least twice, to expose spelling problems."""
    return quality.region_frequency(tables.customers(spark, base_dir))


def negative_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and total of the return and cancellation lines."""
    return quality.negative_sales_summary(_fact(spark, base_dir))


def negative_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The return and cancellation lines themselves."""
    return quality.negative_sales_rows(_fact(spark, base_dir))


def standardize_region_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair region casing and write the repaired customer table to a new location."""
    return storage.write_version(_repaired_customers(spark, base_dir), "customers_repaired")


def consolidate_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Give all customers of a state the region that most of them hold; write the repaired customers."""
    return storage.write_version(quality.consolidate_regions(tables.customers(spark, base_dir)), "customers_consolidated")


def dimension_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the customer and product tables."""
    return quality.dimension_null_profile(tables.customers(spark, base_dir),
                                          tables.products(spark, base_dir))


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with no missing value, unchanged."""
    return quality.drop_incomplete_rows(_fact(spark, base_dir))


def region_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region spellings that differ from another only by letter case, with customer counts."""
    return quality.region_case_variants(tables.customers(spark, base_dir))


def join_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines kept by each inner join of the dashboard, and its number of groups."""
    return quality.join_row_audit(_fact(spark, base_dir), tables.products(spark, base_dir),
                                  _repaired_customers(spark, base_dir))


def quarantine_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag every line with its first broken rule; write clean and quarantined lines apart."""
    tagged = quality.quarantine_order_lines(_fact(spark, base_dir), tables.products(spark, base_dir),
                                            tables.customers(spark, base_dir))
    clean, held = cleaning.write_judged(tagged, new_output_path(spark, "quarantine_order_lines"))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(held)


def repair_line_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match miswritten ids to the master tables; write the lines with repaired ids and those still unmatched."""
    fact, keyed = _fact(spark, base_dir), tables.keyed_lines(spark, base_dir)
    masters = {"customer_id": tables.customers(spark, base_dir), "product_id": tables.products(spark, base_dir)}
    ids = fact.select(*masters).unionByName(keyed.select(*masters))
    repairs = [id_repair.repaired_ids(ids, master, column) for column, master in masters.items()]
    repairs = storage.write_version(repairs[0].unionByName(repairs[1]), "repaired_ids")
    for name, lines in (("order_lines", fact), ("keyed_lines", keyed)):
        judged = storage.write_version(id_repair.with_repaired_ids(lines, repairs), f"{name}_repaired")
        storage.write_version(judged.where(F.size("open_ids") > 0), f"{name}_unmatched")
    return repairs


# --- product reports ----------------------------------------------------------

def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling product groups (name and category) by net sales."""
    return products.top_products(_fact(spark, base_dir), tables.products(spark, base_dir))


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product groups ranked third or better within their category, ties included."""
    return products.top_products_per_category(_fact(spark, base_dir), tables.products(spark, base_dir))


def product_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of net sales held by the ten best sellers."""
    return products.product_concentration(_fact(spark, base_dir), tables.products(spark, base_dir))


def product_revenue_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product group in best-seller order with its cumulative share of revenue."""
    return products.product_revenue_pareto(_fact(spark, base_dir), tables.products(spark, base_dir))


def category_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's net sales and share of all matched sales."""
    return products.category_concentration(_fact(spark, base_dir), tables.products(spark, base_dir))


def category_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net sales per category with a running total per category."""
    return products.category_monthly_sales(_fact(spark, base_dir), tables.products(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought in the same order, with the orders that hold both and their lift."""
    return products.products_bought_together(_fact(spark, base_dir))


# --- regional reports -------------------------------------------------------------

def regional_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per (repaired) customer region, largest first."""
    return regions.regional_sales(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the two best regions; a missing region can take a slot but is not shown."""
    return regions.top_regions(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def segment_region_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and buying customers by market segment and region."""
    return regions.segment_region_sales(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def location_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and buying customers by region, state and city, with subtotals."""
    return regions.location_sales(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def subcategory_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales of every sub-category and its share of its category."""
    return products.subcategory_sales(_fact(spark, base_dir), tables.products(spark, base_dir))


def regional_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's share of all regional net sales."""
    return regions.regional_concentration(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def region_monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's percentage of the month's net sales."""
    return regions.region_monthly_share(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def region_mom_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth of net sales within each region."""
    return regions.region_mom_growth(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def region_spelling_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw region spelling with its repaired form, customers and sales."""
    return regions.region_spelling_map(tables.customers(spark, base_dir), _fact(spark, base_dir))


def regional_sales_as_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales by the region that customers belonged to when they ordered."""
    return regions.regional_sales_as_ordered(_fact(spark, base_dir), tables.customers(spark, base_dir),
                                             tables.customer_updates(spark, base_dir))


# --- dashboard -------------------------------------------------------------------

def executive_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read customers after the region repair (written first), build and write the dashboard."""
    repaired = storage.write_version(_repaired_customers(spark, base_dir), "customers_repaired")
    board = dashboard.executive_dashboard(_fact(spark, base_dir), tables.products(spark, base_dir), repaired)
    return storage.write_version(board, "executive_dashboard")


def period_sales_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last quarter of 2024 by category and region beside the same quarter a year earlier, from the fact stored by month."""
    stored = storage.kept_layout_by_date(_fact(spark, base_dir), tables.table_path(base_dir, tables.ORDER_LINES))
    return dashboard.period_sales_comparison(stored, tables.products(spark, base_dir), _repaired_customers(spark, base_dir))


def returns_rate_by_category_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales, returns, net sales and return share per (category, region)."""
    return dashboard.returns_rate_by_category_region(_fact(spark, base_dir), tables.products(spark, base_dir),
                                                     _repaired_customers(spark, base_dir))


def returns_by_category_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and total of return lines per (category, region)."""
    return dashboard.returns_by_category_region(_fact(spark, base_dir), tables.products(spark, base_dir),
                                                _repaired_customers(spark, base_dir))


# --- trends ------------------------------------------------------------------------

def mom_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month growth of net sales, as a fraction."""
    return trends.mom_growth(_fact(spark, base_dir))


def cumulative_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net sales with a running total that never resets."""
    return trends.cumulative_sales(_fact(spark, base_dir))


def trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales, growth and running total; writes the trend table."""
    report = trends.trend_report(_fact(spark, base_dir)).drop("_prev")
    # The stored series is a dozen rows a year; re-sorting it on read is free.
    return storage.write_version(report, "trend_report").orderBy(F.col("sales_month").asc_nulls_last())


def sales_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the month-over-month growth rates."""
    return trends.sales_volatility(_fact(spark, base_dir))


def seasonality_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each calendar month's mean sales relative to the mean of all months."""
    return trends.seasonality_index(_fact(spark, base_dir))


def sales_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose net sales break with weekday and season."""
    return behaviour.sales_anomalies(_fact(spark, base_dir))


def monthly_order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: orders, buying customers, lines, net sales and mean order value."""
    return trends.monthly_order_metrics(_fact(spark, base_dir))


# --- customers -------------------------------------------------------------------

def customer_tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per value tier (High, Medium, Low) by mean line amount."""
    return customers.customer_tier_counts(_fact(spark, base_dir))


def customer_segmentation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per buying customer with tier and order gaps; writes the segmentation table."""
    report = customers.customer_segmentation_report(_fact(spark, base_dir))
    return storage.write_version(report, "customer_segmentation")


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days between each buying customer's consecutive orders."""
    return customers.customer_order_gaps(_fact(spark, base_dir))


def customer_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a customer hasn't ordered again after so many days, gaps still open included."""
    return behaviour.customer_survival(_fact(spark, base_dir))


def returns_matched_to_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every return with the purchase it most likely reverses."""
    return behaviour.returns_matched_to_sales(_fact(spark, base_dir))


def customer_tiers_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers per (region, value tier)."""
    return customers.customer_tiers_by_region(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month still buying in later months."""
    return customers.customer_cohort_retention(_fact(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order: date, lines, products, customers and net total."""
    return customers.order_totals(_fact(spark, base_dir))


# --- change feed -------------------------------------------------------------------

def apply_customer_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the change feed into the master; write the merged table as a new version."""
    merged = changes.apply_customer_updates(tables.customers(spark, base_dir),
                                            tables.customer_updates(spark, base_dir))
    return storage.write_version(merged, "customers_merged")


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated version history of every customer; writes the history table."""
    history = changes.customer_version_history(tables.customer_updates(spark, base_dir))
    return storage.write_version(history, "customer_history")


def star_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and customers that changed between the star of mid-2024 and the current one."""
    return versions.star_version_diff(_fact(spark, base_dir), tables.customers(spark, base_dir),
                                      tables.customer_updates(spark, base_dir))


# --- storage ---------------------------------------------------------------------

def layout_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact stored bucketed and sorted by product id, read back."""
    return storage.layout_by_product(_fact(spark, base_dir))


def layout_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact stored bucketed and sorted by customer id, read back."""
    return storage.layout_by_customer(_fact(spark, base_dir))


def layout_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact stored partitioned by order month and sorted by date, read back."""
    return storage.layout_by_date(_fact(spark, base_dir))


def layout_by_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact stored along a curve through product, customer and date, read back."""
    return storage.layout_by_curve(_fact(spark, base_dir))


def load_star_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the delivered star; write it to a new folder only if every check passes."""
    star = tables.read_star(spark, base_dir)
    return load.load_star_checked(spark, star.customers, star.products, star.sales,
                                  new_output_path(spark, "star"))


def load_star_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the uploaded text lines, check the star and write it only if every check passes."""
    return load.load_star_from_text(spark, tables.customers(spark, base_dir), tables.products(spark, base_dir),
                                    tables.line_uploads(spark, base_dir), new_output_path(spark, "star"))


def load_dimensions_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load customers and products from their text files; lines that don't fit are set aside with a reason."""
    loaded = dimensions.load_dimensions_from_text(tables.dimension_files(spark, base_dir))
    return dimensions.dimension_listing(loaded["customers"], loaded["products"])


def deduplicate_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the latest delivered version of each (order, product); write the cleaned fact."""
    return storage.write_version(quality.deduplicate_order_lines(_fact(spark, base_dir)),
                                 "order_lines_deduplicated")


# --- uploads -----------------------------------------------------------------------

def ingest_line_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type uploaded lines; append valid ones to the fact and quarantine the rest."""
    root = new_output_path(spark, "ingest")
    return ingest.ingest_line_uploads(tables.line_uploads(spark, base_dir), f"{root}/order_lines",
                                      f"{root}/quarantine")


def incremental_upload_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load upload files once each, in file-name order, resumable after a stop."""
    return ingest.incremental_upload_load(tables.line_uploads(spark, base_dir),
                                          new_output_path(spark, "incremental_load"))


def upload_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: deliveries, lines, loaded and quarantined lines."""
    return upload_rules.upload_file_audit(tables.line_uploads(spark, base_dir))


def refresh_from_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the star up to date from uploads and customer changes, clean it and publish the dashboard."""
    star = tables.read_star(spark, base_dir)
    return cleaning.refresh_from_deliveries(star.sales, tables.line_uploads(spark, base_dir), star.products, star.customers,
                                            tables.customer_updates(spark, base_dir), new_output_path(spark, "refresh"))


# --- estimates -------------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HLL sketches)."""
    return approx.distinct_customers_by_month(_fact(spark, base_dir))


def approx_distinct_products_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products bought per region (merged HLL sketches)."""
    return approx.distinct_products_by_region(_fact(spark, base_dir), _repaired_customers(spark, base_dir))


def approx_line_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of line amounts per category."""
    return products.line_amount_quantiles(_fact(spark, base_dir), tables.products(spark, base_dir))


def approx_order_value_median_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median order value per month."""
    return customers.order_value_median_by_month(_fact(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least 1% of all lines, found in one pass."""
    return approx.heavy_hitter_products(_fact(spark, base_dir))


# --- models and the suite ---------------------------------------------------------

def customer_value_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers grouped by recency, frequency and monetary value (k-means)."""
    return clusters.customer_value_clusters(_fact(spark, base_dir))


def monthly_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales forecast for the twelve months after the last complete month."""
    return trends.monthly_sales_forecast(_fact(spark, base_dir))


def coherent_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts per category and region that add up to the company's; writes the forecast table."""
    return storage.write_version(coherent.coherent_forecast(
        _fact(spark, base_dir), tables.products(spark, base_dir), _repaired_customers(spark, base_dir)), "coherent_forecast")


def report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair regions, then write every business report in one run; lists what was written."""
    return suite.report_suite(spark, base_dir)


def cleaned_report_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the lines and repair regions, then write every business report; lists what was written."""
    return suite.cleaned_report_suite(spark, base_dir)
