"""The executive dashboard and the reports that share its star join.

Lines take their category from the catalog first and are then summed per
(category, customer id).  There are few categories, so the customer join sees a
few rows per customer, however often one buys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.functions.money import percent_of, ratio
from salesstar.sources.schemas import TOTAL


def line_sums(sales: DataFrame, products: DataFrame, customers: DataFrame, by: Sequence[str] = (), **sums: Column) -> DataFrame:
    """The named per-line values summed by (category, region), and ``by``, over lines matching both dimensions."""
    per_customer = (sales.where(F.col("customer_id").isNotNull())
                    .join(products.select("product_id", "category"), "product_id", "inner")
                    .groupBy("category", "customer_id", *by).agg(*[F.sum(v).alias(name) for name, v in sums.items()]))
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
            .groupBy("category", "region", *by).agg(*[F.sum(name).alias(name) for name in sums]))


def executive_dashboard(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales by (category, region) over lines matching both dimensions; no subtotals."""
    return (line_sums(sales, products, customers, total=F.col("sales"))
            .select("category", "region", F.col("total").cast(TOTAL).alias("total_sales")))


def sales_and_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The executive dashboard with the number of lines behind each total."""
    return (line_sums(sales, products, customers, total=F.col("sales"), lines=F.lit(1))
            .select("category", "region", F.col("total").cast(TOTAL).alias("total_sales"),
                    F.col("lines").cast("bigint").alias("line_count")))


def year_earlier(day: date) -> date:
    """The same day one year before; 28 February for 29 February."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def period_sales_comparison(dated_sales: DataFrame, products: DataFrame, customers: DataFrame,
                            period_start: date = date(2024, 10, 1), period_end: date = date(2024, 12, 31)) -> DataFrame:
    """Net sales of a period by (category, region) beside those of the same period a year earlier.

    ``dated_sales`` is the fact as stored by date, with its ``sales_month``: only
    the months that the two periods touch are read.  Both ends are inclusive.
    """
    periods = {"period_sales": (period_start, period_end),
               "prior_year_sales": (year_earlier(period_start), year_earlier(period_end))}
    within = {name: F.col("order_date").between(*ends) for name, ends in periods.items()}
    months = [F.col("sales_month").between(first.replace(day=1), last) for first, last in periods.values()]
    lines = dated_sales.where((months[0] | months[1]) & (within["period_sales"] | within["prior_year_sales"]))
    cells = line_sums(lines, products, customers, **{name: F.when(inside, F.col("sales")) for name, inside in within.items()})
    growth = ratio(F.col("period_sales") - F.col("prior_year_sales"), F.col("prior_year_sales"))
    return cells.select("category", "region", *[F.col(name).cast(TOTAL).alias(name) for name in periods],
                        growth.alias("growth_rate"))


def returns_by_category_region(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and total of return lines (sales below 0) by (category, region)."""
    return (line_sums(sales.where(F.col("sales") < 0), products, customers, total=F.col("sales"), lines=F.lit(1))
            .select("category", "region", F.col("lines").cast("bigint").alias("return_count"),
                    F.col("total").cast(TOTAL).alias("return_value")))


def returns_rate_by_category_region(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Gross sales, returns, net sales and the share of gross lost to returns, per (category, region).

    Over lines matching both dimensions.  ``gross_sales`` sums the positive
    amounts, ``returns_value`` the negative ones (a negative number), and
    ``return_rate_pct`` is ``100 * -returns / gross`` rounded half away from
    zero; NULL without gross sales.
    """
    amount = F.col("sales")
    cells = (line_sums(sales, products, customers, gross=F.when(amount > 0, amount), returns=F.when(amount < 0, amount), net=amount)
             .select("category", "region", F.coalesce("gross", F.lit(0)).cast(TOTAL).alias("gross_sales"),
                     F.coalesce("returns", F.lit(0)).cast(TOTAL).alias("returns_value"),
                     F.col("net").cast(TOTAL).alias("net_sales")))
    returned = (-F.col("returns_value")).cast(TOTAL)
    return cells.withColumn("_returned", returned).select(
        "category", "region", "gross_sales", "returns_value", "net_sales",
        percent_of("_returned", "gross_sales").alias("return_rate_pct"))
