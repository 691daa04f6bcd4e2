"""Monthly trend reports.

Lines are first summed per month; the series has one row per month with lines
(months without lines have no row) plus one NULL-date row ordered after every
real month.  Windows over that series are unpartitioned, which is right: it has
about a dozen rows per year whatever the size of the fact.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.dates import month_start
from salesstar.functions.money import ratio
from salesstar.session import checkpointed
from salesstar.sources.schemas import TOTAL



def _month_order():
    return F.col("sales_month").asc_nulls_last()


def monthly_totals(sales: DataFrame) -> DataFrame:
    """``sales_month``, ``monthly_sales`` (NULL when a month has no known amount), ``line_count``."""
    return (sales.groupBy(month_start("order_date").alias("sales_month"))
            .agg(F.sum("sales").cast(TOTAL).alias("monthly_sales"),
                 F.count(F.lit(1)).alias("line_count")))


def trend_report(sales: DataFrame) -> DataFrame:
    """Monthly net sales, month-over-month growth (a fraction) and the running total.

    Growth compares with the preceding row, so a month after a gap compares
    with the last month that has data; it is NULL for the first row and when
    the previous total is NULL or 0.
    """
    w = Window.orderBy(_month_order())
    prev = F.lag("monthly_sales", 1).over(w)
    running = F.sum("monthly_sales").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (monthly_totals(sales)
            .select("sales_month", "monthly_sales", prev.alias("_prev"), running.cast(TOTAL).alias("cumulative_sales"))
            .select("sales_month", "monthly_sales",
                    ratio(F.col("monthly_sales") - F.col("_prev"), F.col("_prev")).alias("mom_growth_rate"),
                    "cumulative_sales", "_prev")
            .orderBy(_month_order()))


def mom_growth(sales: DataFrame) -> DataFrame:
    """Months that have a previous month with a known total, with the growth fraction."""
    return (trend_report(sales).where(F.col("_prev").isNotNull())
            .select("sales_month", F.col("monthly_sales").alias("current_month_sales"), "mom_growth_rate"))


def cumulative_sales(sales: DataFrame) -> DataFrame:
    """Monthly net sales with a running total that never resets, NULL month last."""
    return trend_report(sales).select("sales_month", "monthly_sales", "cumulative_sales")


def sales_volatility(sales: DataFrame) -> DataFrame:
    """One row of summary statistics over the non-NULL month-over-month growth rates."""
    rates = mom_growth(sales).select("mom_growth_rate").where(F.col("mom_growth_rate").isNotNull())
    return rates.agg(F.count(F.lit(1)).alias("growth_count"),
                     F.avg("mom_growth_rate").alias("mean_growth"),
                     F.stddev_samp("mom_growth_rate").alias("stddev_growth"),
                     F.min("mom_growth_rate").alias("min_growth"),
                     F.max("mom_growth_rate").alias("max_growth"))


def seasonality_index(sales: DataFrame) -> DataFrame:
    """Each calendar month's mean monthly sales relative to the mean of all months.

    Uses the dated months with a known total; absent months are not zeros.
    """
    months = (monthly_totals(sales)
              .where(F.col("sales_month").isNotNull() & F.col("monthly_sales").isNotNull()))
    per_cal = (months.groupBy(F.month("sales_month").alias("calendar_month"))
               .agg(F.count(F.lit(1)).alias("month_count"), F.sum("monthly_sales").alias("_sum")))
    everything = Window.partitionBy()
    all_sum, all_count = F.sum("_sum").over(everything), F.sum("month_count").over(everything)
    mean = F.col("_sum").cast("double") / F.col("month_count")
    overall = all_sum.cast("double") / all_count
    return (per_cal.select("calendar_month", "month_count", mean.alias("mean_monthly_sales"),
                           F.when(overall != 0, mean / overall).alias("seasonal_index"))
            .orderBy("calendar_month"))


def monthly_order_metrics(sales: DataFrame) -> DataFrame:
    """Per month: distinct orders and buying customers, lines, net sales, mean value per order.

    Distinct orders and distinct buyers are each counted as the number of
    (month, order) and (month, customer) groups: two plain aggregations with
    map-side partial grouping instead of distinct counts, joined to the line
    totals on the month (a few dozen rows a year; NULL month matched too).
    """
    dated = sales.withColumn("sales_month", month_start("order_date"))
    lines = dated.groupBy("sales_month").agg(F.count(F.lit(1)).alias("line_count"),
                                             F.sum("sales").cast(TOTAL).alias("net_sales"))
    orders = (dated.groupBy("sales_month", "order_id").agg(F.lit(1).alias("_one"))
              .groupBy(F.col("sales_month").alias("_om")).agg(F.count("order_id").alias("order_count")))
    buyers = (dated.groupBy("sales_month", "customer_id").agg(F.lit(1).alias("_one"))
              .groupBy(F.col("sales_month").alias("_cm")).agg(F.count("customer_id").alias("customer_count")))
    out = (lines.join(orders, lines["sales_month"].eqNullSafe(orders["_om"]), "left")
           .join(buyers, lines["sales_month"].eqNullSafe(buyers["_cm"]), "left"))
    return out.select("sales_month", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                      F.coalesce("customer_count", F.lit(0)).alias("customer_count"), "line_count", "net_sales",
                      ratio(F.col("net_sales"), F.col("order_count")).alias("avg_order_value")) \
        .orderBy(_month_order())


def month_index(col: str):
    return (F.year(col) * 12 + F.month(col)).cast("double")


def last_complete_month(latest: datetime.date) -> datetime.date:
    """The first day of the last month that is recorded to its end, given the last order date."""
    following = latest + _one_day()
    return (following.replace(day=1) - _one_day()).replace(day=1)


def monthly_sales_forecast(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast net sales of the ``horizon`` months after the last complete month.

    History is the complete months: the month of the last order date counts
    only when that date is the month's last day, so a partly recorded month
    neither drags its calendar month's factor down nor starts the forecast.
    A multiplicative model on those monthly totals: a straight-line trend
    fitted by least squares over the month index, times a seasonal factor per
    calendar month (the mean ratio of actual to trend in that calendar month,
    scaled so the factors average 1; a calendar month with no history gets 1).
    ``trend_sales`` is the trend alone.

    The fact is aggregated once into the monthly series (twelve rows a year),
    which is stored with an eager checkpoint; the fit runs over that series.
    """
    series = checkpointed(sales.where(F.col("order_date").isNotNull())
                          .groupBy(month_start("order_date").alias("sales_month"))
                          .agg(F.sum("sales").alias("_sum"), F.max("order_date").alias("_latest")))
    latest = series.agg(F.max("_latest")).first()[0]
    if latest is None:
        return series.sparkSession.createDataFrame(
            [], "sales_month date, forecast_sales double, trend_sales double, seasonal_factor double")
    last_complete = last_complete_month(latest)
    months = (series.where(F.col("_sum").isNotNull() & (F.col("sales_month") <= F.lit(last_complete)))
              .select("sales_month", F.col("_sum").cast("double").alias("y"),
                      month_index("sales_month").alias("t")))
    fit = months.agg(F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept")).first()
    trend = F.lit(fit.intercept or 0.0) + F.lit(fit.slope or 0.0) * F.col("t")
    ratios = (months.withColumn("_trend", trend)
              .where(F.col("_trend") != 0)
              .groupBy(F.month("sales_month").alias("calendar_month"))
              .agg(F.avg(F.col("y") / F.col("_trend")).alias("_raw")))
    factors = ratios.select("calendar_month", (F.col("_raw") / F.avg("_raw").over(Window.partitionBy()))
                            .alias("seasonal_factor"))
    first, last = F.add_months(F.lit(last_complete), 1), F.add_months(F.lit(last_complete), horizon)
    future = (series.sparkSession.range(1)
              .select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("sales_month"))
              .withColumn("t", month_index("sales_month"))
              .withColumn("trend_sales", trend)
              .withColumn("calendar_month", F.month("sales_month")))
    # factors holds at most twelve rows, one per calendar month.
    out = future.join(F.broadcast(factors), "calendar_month", "left").withColumn(
        "seasonal_factor", F.coalesce("seasonal_factor", F.lit(1.0)))
    return out.select("sales_month", (F.col("trend_sales") * F.col("seasonal_factor")).alias("forecast_sales"),
                      "trend_sales", "seasonal_factor").orderBy("sales_month")


def _one_day():
    return datetime.timedelta(days=1)
