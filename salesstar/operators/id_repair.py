"""Repair of miswritten ids: match what was written to the master table's ids, allowing one slip.

Two texts that one slip turns into each other - a character replaced, missing
or added, or two neighbours swapped - become equal when at most one character
is left out of each.  So both sides are joined on their texts with up to one
character left out, and only pairs that meet there are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.operators.joins import unmatched_keys
from salesstar.session import checkpointed


def compared(text: Column) -> Column:
    """Upper case without leading and trailing spaces."""
    return F.upper(F.trim(text))


def _shortened(text: Column) -> Column:
    """The text and every text with one character left out."""
    places = F.sequence(F.lit(1), F.char_length(text))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.when(text == "", F.array(text)).otherwise(F.concat(F.array(text), without)))


def one_slip(one: Column, two: Column) -> Column:
    """Whether one character replaced, missing or added, or one swap of neighbours, separates two texts."""
    size = F.char_length(one)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))),
        lambda i: F.concat(F.substring(one, F.lit(1), i - 1), F.substring(one, i + 1, F.lit(1)), F.substring(one, i, F.lit(1)),
                           F.substring(one, i + 2, size)) == two)
    return (one != two) & ((F.levenshtein(one, two, 1) == 1) | ((size == F.char_length(two)) & swapped))


def repaired_ids(lines: DataFrame, master: DataFrame, column: str) -> DataFrame:
    """One row per text in ``column`` that is no id of ``master``: what it most likely stands for.

    Returns ``id_column``, ``written_id``, ``repaired_id``, ``match`` and ``line_count``.  ``match`` is ``spelling``
    for one id that differs only in case and outer spaces, ``slip`` for one id that is one slip away if there is none
    of the first kind, ``ambiguous`` for several and ``none`` for no candidate.
    """
    unknown = unmatched_keys(lines, master, column)
    written = checkpointed(lines.join(unknown, column).groupBy(F.col(column).alias("written_id")).agg(F.count("*").alias("line_count"))
                           .withColumn("text", compared(F.col("written_id"))))
    ids = master.where(F.col(column).isNotNull()).select(F.col(column).alias("id"), compared(F.col(column)).alias("id_text")).distinct()
    usable = written.where("text != ''").select("written_id", "text")
    equal = usable.join(ids, F.col("text") == F.col("id_text")).select("written_id", "id")
    parts = usable.join(equal.select("written_id"), "written_id", "left_anti").withColumn("part", F.explode(_shortened(F.col("text"))))
    near = (parts.join(ids.withColumn("part", F.explode(_shortened(F.col("id_text")))), "part")
            .where(one_slip(F.col("text"), F.col("id_text"))).select("written_id", "id").distinct())
    found = (equal.withColumn("match", F.lit("spelling")).union(near.withColumn("match", F.lit("slip")))
             .groupBy("written_id", "match").agg(F.count("*").alias("candidates"), F.min("id").alias("id")))
    single = F.col("candidates") == 1
    return written.join(found, "written_id", "left").select(
        F.lit(column).alias("id_column"), "written_id", F.when(single, F.col("id")).alias("repaired_id"),
        F.when(single, F.col("match")).when(F.col("candidates") > 1, "ambiguous").otherwise("none").alias("match"), "line_count")


def with_repaired_ids(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """``lines`` with repaired ids; ``open_ids`` names the id columns whose text still matches no master row."""
    out, still_open = lines, []
    for column in ("customer_id", "product_id"):
        of = repairs.where(F.col("id_column") == column).select(
            F.col("written_id").alias(column), F.col("repaired_id").alias(f"{column}_repaired"), F.lit(True).alias(f"{column}_written"))
        out = out.join(of, column, "left")
        still_open.append(F.when(F.col(f"{column}_written") & F.col(f"{column}_repaired").isNull(), F.lit(column)))
    return out.select(*[F.coalesce(f"{c}_repaired", c).alias(c) if c in ("customer_id", "product_id") else F.col(c) for c in lines.columns],
                      F.array_compact(F.array(*still_open)).alias("open_ids"))
