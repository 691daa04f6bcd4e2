"""Regional reports.

Region belongs to the customer, so lines are summed per customer id (and
month, where needed) before the customer join.  That removes the skew of a hot
account from the join -- it becomes one partial sum per input partition -- and
shrinks the join input from lines to customers.  Pass customers after
:func:`~salesstar.operators.quality.standardize_region_case`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.dates import month_start
from salesstar.functions.money import percent_of, ratio
from salesstar.functions.text import title_case
from salesstar.sources.schemas import TOTAL


def customer_line_totals(sales: DataFrame, *extra_keys) -> DataFrame:
    """Net sales (``_sum``) and line count (``_n``) per customer id and ``extra_keys``."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", *extra_keys)
            .agg(F.sum("sales").alias("_sum"), F.count(F.lit(1)).alias("_n")))


def region_totals(sales: DataFrame, customers: DataFrame, total: str = "total_regional_sales") -> DataFrame:
    """Net sales per region over lines whose customer id matches a customer."""
    per_customer = customer_line_totals(sales)
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
            .groupBy("region").agg(F.sum("_sum").cast(TOTAL).alias(total)))


def _largest_first(total: str):
    return [F.col(total).desc_nulls_first(), F.col("region").asc_nulls_last()]


def regional_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales per region, largest first (NULL totals first, ties by region)."""
    return region_totals(sales, customers).orderBy(*_largest_first("total_regional_sales"))


def top_regions(sales: DataFrame, customers: DataFrame, n: int = 2) -> DataFrame:
    """Totals of the ``n`` best regions; a NULL region can take a slot but is not shown."""
    top = region_totals(sales, customers).orderBy(*_largest_first("total_regional_sales")).limit(n)
    return (top.where(F.col("region").isNotNull())
            .select("region", F.col("total_regional_sales").alias("top_regional_sales"))
            .orderBy(*_largest_first("top_regional_sales")))


def regional_concentration(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each region's share of all regional net sales, NULL region included in the total."""
    regions = region_totals(sales, customers)
    grand = F.sum("total_regional_sales").over(Window.partitionBy()).cast(TOTAL)
    return (regions.withColumn("_grand", grand)
            .select("region", "total_regional_sales",
                    percent_of("total_regional_sales", "_grand").alias("share_pct"))
            .orderBy(*_largest_first("total_regional_sales")))


def region_monthly_totals(sales: DataFrame, customers: DataFrame, total: str) -> DataFrame:
    per_customer = customer_line_totals(sales.withColumn("sales_month", month_start("order_date")),
                                        "sales_month")
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
            .groupBy("sales_month", "region").agg(F.sum("_sum").cast(TOTAL).alias(total)))


def region_monthly_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each region's percentage of the month's net sales over customer-matched lines.

    Ordered by month (NULL last), then share descending (NULL first).
    """
    monthly = region_monthly_totals(sales, customers, "monthly_regional_sales")
    company = F.sum("monthly_regional_sales").over(Window.partitionBy("sales_month")).cast(TOTAL)
    out = monthly.withColumn("total_company_sales", company).withColumn(
        "region_contribution_pct", percent_of("monthly_regional_sales", "total_company_sales"))
    return out.select("sales_month", "region", "monthly_regional_sales", "total_company_sales",
                      "region_contribution_pct").orderBy(
        F.col("sales_month").asc_nulls_last(), F.col("region_contribution_pct").desc_nulls_first(),
        F.col("region").asc_nulls_last())


def region_mom_growth(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Month-over-month growth of net sales within each region; first months keep a NULL rate."""
    monthly = region_monthly_totals(sales, customers, "monthly_sales")
    w = Window.partitionBy("region").orderBy(F.col("sales_month").asc_nulls_last())
    prev = F.lag("monthly_sales", 1).over(w)
    return (monthly.withColumn("_prev", prev)
            .select("region", "sales_month", "monthly_sales",
                    ratio(F.col("monthly_sales") - F.col("_prev"), F.col("_prev")).alias("mom_growth_rate")))


def region_spelling_map(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every raw region spelling with its repaired form, customers, matched sales and variant count.

    ``customers`` is the raw master here: the map shows what the repair merges.
    """
    per_customer = customer_line_totals(sales)
    spelled = (customers.select("customer_id", F.col("region").alias("raw_region"))
               .join(per_customer.select("customer_id", "_sum"), "customer_id", "left")
               .groupBy("raw_region")
               .agg(F.count(F.lit(1)).alias("customer_count"),
                    F.sum("_sum").cast(TOTAL).alias("line_sales"))
               .withColumn("repaired_region", title_case("raw_region")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("repaired_region"))
    return spelled.select("raw_region", "repaired_region", "customer_count", "line_sales",
                          variants.alias("variant_count"))


def segment_region_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales and buying customers per (stored market segment, region)."""
    return (customer_line_totals(sales).join(customers.select("customer_id", "segment", "region"), "customer_id", "inner")
            .groupBy("segment", "region")
            .agg(F.sum("_sum").cast(TOTAL).alias("total_sales"), F.count(F.lit(1)).alias("customer_count")))


def location_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales and buying customers by region, state and city, with a subtotal at every level.

    Cities are summed first; the coarser levels add up the cities' rows.
    """
    places = ["region", "state", "city"]
    cities = (customer_line_totals(sales).join(customers.select("customer_id", *places), "customer_id", "inner")
              .groupBy(*places).agg(F.sum("_sum").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    levels = F.element_at(F.create_map(*[F.lit(x) for x in (7, "total", 3, "region", 1, "state", 0, "city")]),
                          F.grouping_id().cast("int"))
    return (cities.rollup(*places)
            .agg(levels.alias("level"), F.sum("_sum").cast(TOTAL).alias("total_sales"), F.sum("_n").alias("customer_count"))
            .where("customer_count is not null").select("level", *places, "total_sales", "customer_count"))


def regional_sales_as_ordered(sales: DataFrame, customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Net sales and lines by the region that each customer belonged to on the day of the order.

    That is the region of the customer's last change up to and including the
    day, or of the master row before any change.  Lines and changes are reduced
    to one row per customer and day, so a customer's timeline holds at most
    two rows a day, however many lines or changes there are.  Regions are
    title-cased.
    """
    bought = (sales.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", F.col("order_date").alias("day"))
              .agg(F.sum("sales").alias("_sum"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_change", F.lit(None).cast("struct<changed_at:timestamp_ntz,update_id:bigint,region:string>")))
    changed = (updates.where(F.col("changed_at").isNotNull() & F.col("customer_id").isNotNull())
               .groupBy("customer_id", F.col("changed_at").cast("date").alias("day"))
               .agg(F.max(F.struct("changed_at", "update_id", "region")).alias("_change")))
    timeline = bought.unionByName(changed, allowMissingColumns=True)
    # A day's changes come before its lines; a change to a missing region still counts as the last one.
    so_far = Window.partitionBy("customer_id").orderBy("day", F.col("_n").isNotNull())
    valid = (timeline.withColumn("_valid", F.last("_change", ignorenulls=True).over(so_far)).where(F.col("_n").isNotNull())
             .groupBy("customer_id", F.col("_valid").isNotNull().alias("_known"), F.col("_valid.region").alias("_region"))
             .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")))
    master = customers.select("customer_id", F.col("region").alias("_master"))
    first = valid.where(~F.col("_known")).join(master, "customer_id").select(F.col("_master").alias("region"), "_sum", "_n")
    return (valid.where("_known").select(F.col("_region").alias("region"), "_sum", "_n").unionByName(first)
            .groupBy(title_case("region").alias("region"))
            .agg(F.sum("_sum").cast(TOTAL).alias("total_regional_sales"), F.sum("_n").alias("line_count")))
