"""The checked load of the star: every constraint is checked before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesstar.operators.constraints import (
    ORDER_LINE_KEY, key_violation_rows, length_violations, unmatched_row_count)
from salesstar.session import checkpointed
from salesstar.sources.schemas import ORDER_LINES, TEXT_LIMITS
from salesstar.sources.uploads import FIELDS, distinct_lines, typed_amount, typed_date, typed_table

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("violation_count", T.LongType()),
])


def star_checks(customers: DataFrame, products: DataFrame, sales: DataFrame,
                names: tuple[str, str, str] = ("customer_master", "product_catalog", "order_lines")) -> DataFrame:
    """Every check of the star with its offending-row count, zero counts included.

    Keys (``pk_*``: rows of a repeated complete key), required fact values,
    foreign keys (a NULL id passes) and declared text widths.  Values are
    compared exactly as stored.
    """
    c_name, p_name, s_name = names

    def count_row(name: str, table: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                         F.col("violation_count").cast("bigint"))

    # Required values are counted in the same pass over the fact as its text widths.
    missing = F.col("order_id").isNull() | F.col("product_id").isNull()
    fact_pass = length_violations(sales, s_name, TEXT_LIMITS["sales"],
                                  extra={"not_null_order_line": missing})
    parts = [
        count_row("pk_customer", c_name, key_violation_rows(customers, ["customer_id"])),
        count_row("pk_product", p_name, key_violation_rows(products, ["product_id"])),
        count_row("pk_order_line", s_name, key_violation_rows(sales, ORDER_LINE_KEY)),
        count_row("fk_product", s_name, unmatched_row_count(sales, products, "product_id")),
        count_row("fk_customer", s_name, unmatched_row_count(sales, customers, "customer_id")),
        length_violations(customers, c_name, TEXT_LIMITS["customers"]),
        length_violations(products, p_name, TEXT_LIMITS["products"]),
        fact_pass,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star_checked(spark: SparkSession, customers: DataFrame, products: DataFrame,
                      sales: DataFrame, target_dir: str, database: str | None = None,
                      more_checks: DataFrame | None = None) -> DataFrame:
    """Write ``customers``, ``products`` and ``sales`` under ``target_dir`` only if every check passes.

    Runs all checks first (one small result, at most a row per check, comes
    to the driver) and returns the failed checks; when none failed the three
    tables are written, otherwise the target is left untouched.  With
    ``database`` the tables are also registered in the session catalog as
    ``<database>.customers`` and so on, the database located under
    ``target_dir``.  ``more_checks`` are counted with the others.
    """
    checks = star_checks(customers, products, sales)
    if more_checks is not None:
        checks = checks.unionByName(more_checks)
    failed = [r for r in checks.collect() if r.violation_count > 0]
    if not failed:
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target_dir}/_database'")
        for name, df in (("customers", customers), ("products", products), ("sales", sales)):
            writer = df.write.mode("errorifexists").format("parquet").option("path", f"{target_dir}/{name}")
            if database:
                writer.saveAsTable(f"`{database}`.`{name}`")
            else:
                writer.save()
    return spark.createDataFrame([tuple(r) for r in failed], CHECK_SCHEMA)


def load_star_from_text(spark: SparkSession, customers: DataFrame, products: DataFrame, lines: DataFrame,
                        target_dir: str) -> DataFrame:
    """Type delivered text lines, run every check and write the star only if none fails.

    ``type_order_date`` and ``type_sales`` count the lines whose date or amount
    is given but does not fit its type.  Such a value is NULL in the other
    checks, which still judge the line.
    """
    text = checkpointed(distinct_lines(lines).select(*[F.nullif(F.trim(F.col(f)), F.lit("")).alias(f) for f in FIELDS]))
    day, amount = F.col("order_date"), F.col("sales")
    misfits = text.agg(F.count_if(day.isNotNull() & typed_date(day).isNull()).alias("type_order_date"),
                       F.count_if(amount.isNotNull() & typed_amount(amount).isNull()).alias("type_sales"))
    checks = (misfits.unpivot([], ["type_order_date", "type_sales"], "check_name", "violation_count")
              .select("check_name", F.lit("order_lines").alias("table_name"), "violation_count"))
    typed = typed_table(text, T.StructType([f for f in ORDER_LINES.fields if f.name in FIELDS]))
    return load_star_checked(spark, customers, products, typed, target_dir, more_checks=checks)
