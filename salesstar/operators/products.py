"""Product reports: best sellers, ranks within category, concentration.

Product groups are (product_name, category) as stored, so ids that share both
are merged.  Lines are summed per product id before the catalog join: the join
then sees one row per product instead of one per line, and a hot product costs
one partial sum per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.dates import month_start
from salesstar.functions.money import percent_of
from salesstar.operators.ordering import global_running_total
from salesstar.session import checkpointed
from salesstar.sources.schemas import TOTAL


def product_line_totals(sales: DataFrame, *extra_keys) -> DataFrame:
    """Net sales per product id (and ``extra_keys``); ``_sum`` is NULL when no amount is known."""
    return (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id", *extra_keys).agg(F.sum("sales").alias("_sum")))


def product_group_totals(sales: DataFrame, products: DataFrame, total: str = "total_revenue") -> DataFrame:
    """Net sales per (product_name, category) over lines that match a product."""
    per_product = product_line_totals(sales)
    catalog = products.select("product_id", "product_name", "category")
    return (per_product.join(catalog, "product_id", "inner")
            .groupBy("product_name", "category")
            .agg(F.sum("_sum").cast(TOTAL).alias(total)))


def _best_first(total: str):
    # NULL totals rank as largest; ties by name, then category.
    return [F.col(total).desc_nulls_first(), F.col("product_name").asc_nulls_last(),
            F.col("category").asc_nulls_last()]


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product groups, largest total first."""
    groups = product_group_totals(sales, products)
    return groups.orderBy(*_best_first("total_revenue")).limit(n) \
        .select("product_name", "category", "total_revenue")


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Product groups ranked ``k`` or better within their category; ties can add rows.

    The rank filter sits right on the rank, so Spark limits each category's
    candidates before the final shuffle.
    """
    groups = product_group_totals(sales, products, total="total_sales")
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_first())
    ranked = groups.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
    return (ranked.orderBy(F.col("category").asc_nulls_last(), "_rank",
                           F.col("product_name").asc_nulls_last())
            .select("category", "product_name", "total_sales"))


def product_revenue_pareto(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every product group in best-seller order with its cumulative share of revenue.

    ``position`` counts from 1; ``cumulative_share_pct`` is the exact running
    share rounded to 2 places.  Runs an eager checkpoint to rank globally
    without funnelling the groups through one task.
    """
    groups = product_group_totals(sales, products)
    ranked = global_running_total(groups, _best_first("total_revenue"), "total_revenue",
                                  position="position", running="_running")
    grand = ranked.agg(F.sum("total_revenue").cast(TOTAL)).scalar()
    return (ranked.withColumn("_grand", grand)
            .select("product_name", "category", "total_revenue", "position",
                    percent_of("_running", "_grand").alias("cumulative_share_pct"))
            .orderBy("position"))


def product_concentration(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """One row: revenue of the ``n`` best sellers, all matched revenue and the top share."""
    # Stored once: the best sellers and the grand total both read it.
    groups = checkpointed(product_group_totals(sales, products))
    total = groups.agg(F.sum("total_revenue").cast(TOTAL)).scalar()
    top = groups.orderBy(*_best_first("total_revenue")).limit(n)
    return (top.agg(F.sum("total_revenue").cast(TOTAL).alias("top_revenue"))
            .withColumn("total_revenue", total)
            .select("top_revenue", "total_revenue",
                    percent_of("top_revenue", "total_revenue").alias("top_share_pct")))


def category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales per category as stored, over lines that match a product."""
    per_product = product_line_totals(sales)
    return (per_product.join(products.select("product_id", "category"), "product_id", "inner")
            .groupBy("category").agg(F.sum("_sum").cast(TOTAL).alias("total_sales")))


def category_concentration(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's net sales and share of all matched net sales, largest first.

    Categories are few, so the grand total is a window over the category rows.
    """
    cats = category_totals(sales, products)
    grand = F.sum("total_sales").over(Window.partitionBy()).cast(TOTAL)
    return (cats.withColumn("_grand", grand)
            .select("category", "total_sales", percent_of("total_sales", "_grand").alias("share_pct"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("category").asc_nulls_last()))


def category_monthly_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly net sales per category, with a running total per category.

    The NULL-date month comes after every real month of its category.
    """
    per_product = product_line_totals(sales.withColumn("sales_month", month_start("order_date")),
                                      "sales_month")
    monthly = (per_product.join(products.select("product_id", "category"), "product_id", "inner")
               .groupBy("category", "sales_month").agg(F.sum("_sum").cast(TOTAL).alias("monthly_sales")))
    w = (Window.partitionBy("category").orderBy(F.col("sales_month").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, 0))
    return monthly.withColumn("cumulative_sales", F.sum("monthly_sales").over(w).cast(TOTAL))


def line_amount_quantiles(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25, p50, p75 and p99 of line amounts per category, exact line counts.

    Uses Spark's mergeable quantile sketch; the rank error is at most
    ``1 / accuracy`` of the category's amounts, and every value returned is
    an actual amount.
    """
    lines = (sales.where(F.col("sales").isNotNull() & F.col("product_id").isNotNull())
             .select("product_id", "sales")
             .join(products.select("product_id", "category"), "product_id", "inner"))
    q = F.percentile_approx(F.col("sales"), [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return agg.select("category", "line_count",
                      *[F.col("_q")[i].cast("double").alias(name)
                        for i, name in enumerate(["p25", "p50", "p75", "p99"])])


def subcategory_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales per (category, sub-category) and the percentage of its category's sales."""
    per_product = sales.groupBy("product_id").agg(F.sum("sales").alias("_sum"))
    totals = (per_product.join(products.select("product_id", "category", "sub_category"), "product_id", "inner")
              .groupBy("category", "sub_category").agg(F.sum("_sum").cast(TOTAL).alias("total_sales")))
    whole = F.sum("total_sales").over(Window.partitionBy("category")).cast(TOTAL)
    return (totals.withColumn("_category", whole)
            .select("category", "sub_category", "total_sales", percent_of("total_sales", "_category").alias("category_share_pct")))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Per pair of products: the orders that hold both, and how far beyond chance (``lift``).

    Each order's distinct products are stored first, so repeated lines add
    nothing and the pairs, the orders per product and the number of orders all
    read that table.
    """
    held = checkpointed(sales.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                        .select("order_id", "product_id").distinct())
    orders = held.select("order_id").distinct().count()
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count")))
    popular = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    lift = F.col("order_count") * F.lit(float(orders)) / (F.col("n_a") * F.col("n_b"))
    return (pairs.join(popular.toDF("product_a", "n_a"), "product_a").join(popular.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "order_count", lift.alias("lift")))
