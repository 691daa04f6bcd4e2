"""Estimates that trade a bounded error for one cheap pass.

Distinct counts use mergeable HLL sketches: a sketch per small group is built
map-side and only sketches cross the shuffle, so rolling customers up to
regions never moves individual ids.  Heavy hitters use a mergeable frequent-items
summary with a fixed number of counters per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesstar.functions.dates import month_start

# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def distinct_customers_by_month(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buying customers per dated month."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("sales_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
                 .alias("customers_est")))


def distinct_products_by_region(sales: DataFrame, customers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct products bought per customer region (customer-matched lines).

    One product sketch per customer is joined to the customer's region and the
    sketches are unioned per region.
    """
    per_customer = (sales.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.hll_sketch_agg("product_id", lg_k).alias("_sketch")))
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
            .groupBy("region")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("products_est")))


def heavy_hitter_products(sales: DataFrame, share: float = 0.01, counters: int = 8192) -> DataFrame:
    """Products holding at least ``share`` of all lines with a product id, in one pass.

    A frequent-items sketch with ``counters`` entries estimates the counts; its
    error is below ``4 / counters`` of all lines.  A product is reported when
    its estimate reaches the share less that error, so none at or above the
    share is missed.
    """
    most = int(1 / share) + 1
    summary = sales.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {most}, {counters})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    return (summary.select("_n", F.explode("_top").alias("_item"))
            .where(F.col("_item.count") >= F.col("_n") * F.lit(share - 4 / counters))
            .select(F.col("_item.item").alias("product_id"), F.col("_item.count").cast("double").alias("line_count_est")))
