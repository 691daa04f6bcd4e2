"""Data-quality audits and repairs of the star.

Audits count or list what is wrong; repairs return a new DataFrame and never
touch the table they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesstar.functions.text import title_case
from salesstar.operators.constraints import ORDER_LINE_KEY, orphans
from salesstar.operators.joins import stored_keys, unmatched_keys
from salesstar.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS


def duplicate_key_count(sales: DataFrame, keys: Sequence[str] = ORDER_LINE_KEY) -> DataFrame:
    """One row: rows with a complete key minus distinct complete keys.

    A key held by three rows adds 2.  Counting per key first keeps the
    distinct count a plain partial aggregation.
    """
    keys = list(keys)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    per_key = sales.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"))


def null_key_count(sales: DataFrame, cols: Sequence[str] = ("product_id", "customer_id")) -> DataFrame:
    """One row: lines missing any of ``cols``; each line counts once."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return sales.agg(F.count_if(cond).alias("null_key_count"))


def orphan_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id matches no product, NULL ids included; repeats kept."""
    return orphans(sales, products, "product_id", keep_null=True).select("order_id", "product_id")


def orphan_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose customer id matches no customer, NULL ids included; repeats kept."""
    return orphans(sales, customers, "customer_id", keep_null=True).select("order_id", "customer_id")


def region_frequency(customers: DataFrame, min_count: int = 2) -> DataFrame:
    """Customers per exact region spelling, spellings used at least ``min_count`` times.

    NULL and empty text are spellings of their own.  Most frequent first.
    """
    return (customers.groupBy("region").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), F.asc_nulls_last("region")))


def negative_sales_rows(sales: DataFrame) -> DataFrame:
    """Return and cancellation lines: sales below 0; NULL and 0 are not returns."""
    return sales.where(F.col("sales") < 0)


def negative_sales_summary(sales: DataFrame) -> DataFrame:
    """One row: count and total of the return lines; ``(0, NULL)`` when there are none."""
    return negative_sales_rows(sales).agg(
        F.count(F.lit(1)).alias("negative_sales_count"),
        F.sum("sales").cast("decimal(38,2)").alias("total_negative_value"))


def standardize_region_case(customers: DataFrame) -> DataFrame:
    """Customers with ``region`` title-cased word by word; every other column unchanged.

    Only casing is repaired: typos and spacing survive, NULL stays NULL.
    """
    return customers.withColumn("region", title_case("region"))


def dimension_null_profile(customers: DataFrame, products: DataFrame) -> DataFrame:
    """NULLs per column of both dimensions: ``table_name``, ``column_name``, ``null_count``.

    One aggregate pass per table; empty text is not NULL.
    """
    def profile(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        return counts.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(cols)}, {stacked}) as (column_name, null_count)"),
        ).select("table_name", "column_name", F.col("null_count").cast("bigint"))

    return (profile(customers, "customer_master", CUSTOMER_COLUMNS)
            .unionByName(profile(products, "product_catalog", PRODUCT_COLUMNS)))


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in ``cols`` (all columns by default), unchanged; repeats kept."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def consolidate_regions(customers: DataFrame) -> DataFrame:
    """Customers with one region per state: the one that most of the state's customers hold.

    Regions are title-cased and stripped first; blank ones count as missing.
    A tie goes to the region with the most customers overall, then to the
    first by code point.  Customers without a state, or in a state without any
    region, keep their own.
    """
    repaired = F.trim(title_case("region"))
    cleaned = customers.withColumn("region", F.when(repaired != "", repaired))
    held = cleaned.where(F.col("region").isNotNull()).groupBy("state", "region").agg(F.count(F.lit(1)).alias("n"))
    overall = F.sum("n").over(Window.partitionBy("region"))
    by_state = (held.withColumn("overall", overall).where(F.col("state").isNotNull()).groupBy("state")
                .agg(F.min(F.struct(-F.col("n"), -F.col("overall"), "region")).alias("_first"))
                .select("state", F.col("_first.region").alias("_region")))
    return (cleaned.join(by_state, "state", "left").withColumn("region", F.coalesce("_region", "region"))
            .select(*customers.columns))


def region_case_variants(customers: DataFrame) -> DataFrame:
    """Spellings that differ from another spelling only by letter case, with customer counts.

    ``region_key`` is the lower-case spelling.  The per-spelling counts are
    small (one row per spelling), so the window over a key is cheap.
    """
    per_spelling = (customers.where(F.col("region").isNotNull())
                    .groupBy("region").agg(F.count(F.lit(1)).alias("count"))
                    .withColumn("region_key", F.lower("region")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("region_key"))
    return (per_spelling.withColumn("variants", spellings)
            .where(F.col("variants") > 1)
            .select("region_key", "region", "count")
            .orderBy("region_key", "region"))


def join_row_audit(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: lines kept after each inner join of the dashboard, and its group count.

    ``fact_rows``, ``after_product_join``, ``after_customer_join`` and
    ``output_groups``.  Lines take their category first and are then counted per
    (category, customer), so the customer join sees a few rows per customer.
    Dimension keys are assumed unique, as declared.
    """
    prod = products.select("product_id", "category", F.lit(True).alias("_p"))
    cust = customers.select("customer_id", "region", F.lit(True).alias("_c"))
    per_customer = (sales.select("product_id", "customer_id").join(prod, "product_id", "left")
                    .groupBy("category", "_p", "customer_id").agg(F.count(F.lit(1)).alias("n")))
    joined = per_customer.join(cust, "customer_id", "left")
    both = F.col("_p").isNotNull() & F.col("_c").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("_p").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("after_product_join"),
        F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).cast("bigint").alias("after_customer_join"),
        F.count_distinct(F.when(both, F.struct("category", "region"))).alias("output_groups"),
    )


# Quarantine rules, in the order they are checked; the first failure names the line's reason.
QUARANTINE_REASONS = ("null_product_id", "unknown_product", "null_customer_id",
                      "unknown_customer", "null_order_date", "null_sales")


def quarantine_order_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first rule it breaks, NULL when fit for reporting.

    Matching is exact.  Unknown ids are found over distinct ids and joined
    back as flags (broadcast if Spark finds them small enough), so lines
    are never shuffled against a whole dimension and a repeated dimension key
    never multiplies a line.
    """
    bad_p = stored_keys(unmatched_keys(sales, products, "product_id").withColumn("_p_unknown", F.lit(True)))
    bad_c = stored_keys(unmatched_keys(sales, customers, "customer_id").withColumn("_c_unknown", F.lit(True)))
    flagged = sales.join(bad_p, "product_id", "left").join(bad_c, "customer_id", "left")
    reason = (F.when(F.col("product_id").isNull(), "null_product_id")
              .when(F.col("_p_unknown"), "unknown_product")
              .when(F.col("customer_id").isNull(), "null_customer_id")
              .when(F.col("_c_unknown"), "unknown_customer")
              .when(F.col("order_date").isNull(), "null_order_date")
              .when(F.col("sales").isNull(), "null_sales"))
    return flagged.select(*sales.columns, reason.alias("reason"))


def deduplicate_order_lines(sales: DataFrame) -> DataFrame:
    """One row per complete (order_id, product_id): the latest delivered version.

    Latest means greatest ``loaded_at``, then ``sales``, ``order_date`` and
    ``customer_id``, NULL counting as lowest.  A max over a struct in that
    order picks the winner with map-side partial maxima, so a key delivered
    many times is reduced before the shuffle.
    """
    latest = F.max(F.struct("loaded_at", "sales", "order_date", "customer_id")).alias("_v")
    kept = (sales.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("order_id", "product_id").agg(latest))
    return kept.select("order_id", "_v.order_date", "_v.customer_id", "product_id", "_v.sales",
                       "_v.loaded_at")
