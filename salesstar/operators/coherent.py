"""Forecasts for the parts of a company that add up to the forecast of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.dates import month_start
from salesstar.operators.dashboard import line_sums
from salesstar.operators.trends import last_complete_month, month_index
from salesstar.session import checkpointed

COLUMNS = "level string, name string, sales_month date, base_forecast double, forecast_sales double"


def series_history(cells: DataFrame) -> DataFrame:
    """Monthly totals of the company, every category and every region; 0 in months without a line of theirs."""
    # One date per month on record.
    months = F.array(*[F.lit(r[0]) for r in cells.select("sales_month").distinct().collect()])
    member = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
        ("total", F.lit(None).cast("string")), ("category", F.col("category")), ("region", F.col("region")))]))
    known = cells.select("sales_month", "total", member.alias("_m")).select("_m.*", "sales_month", "total")
    blank = known.select("level", "name").distinct().select("*", F.explode(months).alias("sales_month"), F.lit(0).alias("total"))
    return (known.unionByName(blank).groupBy("level", "name", "sales_month")
            .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("double").alias("y")))


def base_forecasts(history: DataFrame, first, last) -> DataFrame:
    """Every series continued by a straight trend times a factor per calendar month, with the series' ``size``.

    The model is that of :func:`~salesstar.operators.trends.monthly_sales_forecast`.
    """
    series = Window.partitionBy("level", "name")
    fitted = history.withColumn("t", month_index("sales_month")).select(
        "*", F.avg(F.abs("y")).over(series).alias("size"),
        F.coalesce(F.regr_slope("y", "t").over(series), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "t").over(series), F.lit(0.0)).alias("intercept"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    model = ["level", "name", "size", "slope", "intercept"]
    factors = fitted.groupBy(*model, F.month("sales_month").alias("month")).agg(
        F.avg(F.when(trend != 0, F.col("y") / trend)).alias("raw"))
    mean = F.nullif(F.avg("raw").over(series), F.lit(0.0))
    models = (factors.withColumn("factor", F.col("raw") / mean).groupBy(*model)
              .agg(F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias("factors")))
    future = F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("sales_month")
    return (models.select("*", future).withColumn("t", month_index("sales_month"))
            .select("level", "name", "sales_month", "size",
                    (trend * F.coalesce(F.col("factors")[F.month("sales_month")], F.lit(1.0))).alias("base_forecast")))


def reconciled(base: DataFrame) -> DataFrame:
    """Change the forecasts so that categories and regions add up to the total in every month.

    The sum of squared changes, each over its series' ``size``, is least.  For a
    given total, each level then shares its gap by size; the best total is the mean
    of the levels' sums, weighted by one over their sizes.  A level whose size is 0 can't
    change and sets the total.
    """
    level, month = Window.partitionBy("sales_month", "level"), Window.partitionBy("sales_month")
    sums = base.withColumn("_sum", F.sum("base_forecast").over(level)).withColumn("_size", F.sum("size").over(level))
    size = F.nullif("_size", F.lit(0.0))
    # Summed over the rows of a level, these give its sum and 1, each over its size.
    mean = F.sum(F.col("base_forecast") / size).over(month) / F.sum(F.col("size") / size / size).over(month)
    fixed = F.max(F.when(F.col("_size") == 0, F.col("_sum"))).over(month)
    total = sums.withColumn("_total", F.coalesce(fixed, mean))
    change = F.coalesce(F.col("size") / size * (F.col("_total") - F.col("_sum")), F.lit(0.0))
    return total.select("level", "name", "sales_month", "base_forecast", (F.col("base_forecast") + change).alias("forecast_sales"))


def coherent_forecast(sales: DataFrame, products: DataFrame, customers: DataFrame, horizon: int = 12) -> DataFrame:
    """Net sales of the next ``horizon`` months for the company, each category and each region, adding up.

    Over lines that match both dimensions, up to the last complete month.  A
    missing category or region is a series of its own.
    """
    latest = sales.agg(F.max("order_date")).first()[0]
    if latest is None:
        return sales.sparkSession.createDataFrame([], COLUMNS)
    complete = last_complete_month(latest)
    dated = sales.withColumn("sales_month", month_start("order_date")).where(F.col("sales_month") <= F.lit(complete))
    cells = checkpointed(line_sums(dated, products, customers, by=["sales_month"], total=F.col("sales")))
    first, last = F.add_months(F.lit(complete), 1), F.add_months(F.lit(complete), horizon)
    return reconciled(base_forecasts(series_history(cells), first, last))
