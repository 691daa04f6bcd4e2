"""Key, required-value, foreign-key and text-width checks of the star.

Parquet tables accept declared constraints without enforcing them, so these
checks run as queries over the data before it is written anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.operators.joins import stored_keys, unmatched_keys
from salesstar.sources.schemas import FACT_COLUMNS

ORDER_LINE_KEY = ("order_id", "product_id")
REQUIRED_FACT_COLUMNS = ("order_id", "product_id")


def _complete(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def primary_key_violations(df: DataFrame, keys: Sequence[str] = ORDER_LINE_KEY) -> DataFrame:
    """Keys held by more than one row, with ``row_count``.

    Rows with any NULL key part are ignored.  Map-side partial counting means a
    hot key costs one row per input partition in the shuffle.
    """
    keys = list(keys)
    return (df.where(_complete(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def key_violation_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``violation_count``: rows whose complete key is held by more than one row."""
    return (primary_key_violations(df, keys)
            .agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("violation_count")))


def not_null_violations(df: DataFrame, required: Sequence[str] = REQUIRED_FACT_COLUMNS) -> DataFrame:
    """Rows missing any required value, all columns kept, repeats kept."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def orphans(child: DataFrame, parent: DataFrame, key: str, keep_null: bool) -> DataFrame:
    """Child rows whose ``key`` equals no parent key (exact text comparison).

    A NULL key never matches; ``keep_null`` decides whether such rows are
    reported.  The unmatched keys are found over distinct keys, stored, and
    joined back to the child -- broadcast if Spark finds them small enough --
    so the child's rows are not shuffled against the whole parent.
    """
    missing = stored_keys(unmatched_keys(child, parent, key))
    found = child.join(missing, key, "left_semi")
    return found.unionByName(child.where(F.col(key).isNull())) if keep_null else found


def unmatched_row_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row, ``violation_count``: child rows whose non-NULL ``key`` equals no parent key.

    Rows are counted per key map-side first, so only one row per distinct key
    meets the parent, and no child row is moved.
    """
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violation_count"))


def foreign_key_violations(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose non-NULL product or customer id has no dimension row.

    One row per (line, broken constraint): ``fk_product`` or ``fk_customer``
    followed by the line's own columns.  A NULL id never violates.
    """
    cols = [F.col(c) for c in FACT_COLUMNS]
    by_product = orphans(sales, products, "product_id", keep_null=False).select(
        F.lit("fk_product").alias("constraint_name"), *cols)
    by_customer = orphans(sales, customers, "customer_id", keep_null=False).select(
        F.lit("fk_customer").alias("constraint_name"), *cols)
    return by_product.unionByName(by_customer)


def length_violations(df: DataFrame, table_name: str, limits: dict[str, int],
                      extra: dict[str, Column] | None = None) -> DataFrame:
    """Per text column, rows whose value is longer than its declared width (in characters).

    One aggregate pass over the table; returns ``check_name``, ``table_name``,
    ``violation_count`` with a row for every column, zero counts included.
    ``extra`` maps further check names to row conditions counted in the same
    pass.
    """
    checks = {f"length_{table_name}_{c}": F.char_length(c) > n for c, n in limits.items()}
    checks.update(extra or {})
    counts = df.agg(*[F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())])
    stacked = ", ".join(f"'{name}', `_c{i}`" for i, name in enumerate(checks))
    return counts.select(
        F.expr(f"stack({len(checks)}, {stacked}) as (check_name, violation_count)"),
    ).select("check_name", F.lit(table_name).alias("table_name"),
             F.col("violation_count").cast("bigint"))
