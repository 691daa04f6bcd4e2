"""How customers come back and what stands out: survival of order gaps, returns and their purchases, unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.operators.customers import customer_order_rollup
from salesstar.operators.ordering import next_in_group
from salesstar.operators.quality import deduplicate_order_lines
from salesstar.operators.trends import seasonality_index
from salesstar.session import checkpointed
from salesstar.sources.schemas import TOTAL


def customer_survival(sales: DataFrame) -> DataFrame:
    """The chance that a customer hasn't ordered again after so many days (product-limit estimate).

    Every dated order begins a gap.  It closes with the customer's next order; a last order's gap is still open at the
    latest date of the table and counts as at risk until then.  One row per length that a closed gap has.
    """
    orders = (customer_order_rollup(sales.where(F.col("customer_id").isNotNull()))
              .where(F.col("_order_date").isNotNull()).select("customer_id", "order_id", "_order_date"))
    gaps = next_in_group(orders, "customer_id", ["_order_date", "order_id"], ["_order_date"])
    latest = sales.agg(F.max("order_date").alias("latest"))
    closed = F.col("next__order_date").isNotNull()
    # One row per length in days; the windows below run over these few rows.
    lengths = (gaps.join(F.broadcast(latest))
               .groupBy(F.datediff(F.coalesce("next__order_date", "latest"), "_order_date").alias("gap_days"))
               .agg(F.count("*").alias("gaps"), F.count_if(closed).alias("returned")))
    longer = Window.orderBy(F.desc("gap_days"))
    known = lengths.withColumn("at_risk", F.sum("gaps").over(longer)).where("returned > 0")
    return known.select("gap_days", "at_risk", "returned",
                        F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("gap_days")).alias("survival_probability"))


def returns_matched_to_sales(sales: DataFrame) -> DataFrame:
    """Every return with the latest earlier purchase of the same product by the same customer.

    Works on the latest delivered version of each line that has a customer, date and amount.  One running pass per
    customer and product carries the latest purchase along, so returns and purchases are never paired up.
    """
    lines = deduplicate_order_lines(sales).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("sales") != 0))
    returned = F.col("sales") < 0
    so_far = Window.partitionBy("customer_id", "product_id").orderBy("order_date", returned, "order_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    purchase = F.last(F.when(~returned, F.struct("order_id", "order_date", "sales")), ignorenulls=True).over(so_far)
    return (lines.withColumn("_purchase", purchase).where(returned)
            .select("order_id", "product_id", "customer_id", F.col("order_date").alias("return_date"),
                    F.col("sales").alias("return_amount"), F.col("_purchase.order_id").alias("purchase_order_id"),
                    F.col("_purchase.order_date").alias("purchase_date"), F.col("_purchase.sales").alias("purchase_amount"),
                    F.datediff("order_date", "_purchase.order_date").alias("days_kept")))


def sales_anomalies(sales: DataFrame, weeks: int = 4, limit: float = 5.0) -> DataFrame:
    """Days whose net sales are far from those of the same weekday in the weeks around them.

    Sales are first divided by their calendar month's seasonal index.  A day's norm is the median of the same weekday
    up to ``weeks`` weeks before and after; days that differ by more than ``limit`` times the median difference are listed.
    """
    daily = checkpointed(sales.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(F.sum("sales").alias("_sum")))
    season = seasonality_index(sales).select("calendar_month", "seasonal_index")
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    index = F.when(F.col("seasonal_index") > 0, F.col("seasonal_index")).otherwise(1.0)
    # One row per calendar day from here on.
    days = (span.select(F.explode(F.sequence("first", "last")).alias("order_date")).join(daily, "order_date", "left")
            .withColumn("calendar_month", F.month("order_date")).join(season, "calendar_month", "left")
            .select("order_date", F.coalesce("_sum", F.lit(0)).cast(TOTAL).alias("daily_sales"), index.alias("_index"))
            .withColumn("_adjusted", F.col("daily_sales").cast("double") / F.col("_index")))
    order = Window.orderBy("order_date")
    around = F.sort_array(F.array_compact(F.array(
        *[step("_adjusted", 7 * week).over(order) for week in range(1, weeks + 1) for step in (F.lag, F.lead)])))
    size = F.size("_around")
    middle = (F.get("_around", F.floor((size - 1) / 2).cast("int")) + F.get("_around", F.floor(size / 2).cast("int"))) / 2
    judged = checkpointed(days.withColumn("_around", around).where(size > 0).withColumn("_norm", middle)
                          .withColumn("_off", F.abs(F.col("_adjusted") - F.col("_norm"))))
    usual = judged.agg(F.median("_off").alias("_usual"))
    return (judged.join(F.broadcast(usual)).where(F.col("_off") > limit * F.col("_usual"))
            .select("order_date", "daily_sales", (F.col("_norm") * F.col("_index")).alias("expected_sales")))
