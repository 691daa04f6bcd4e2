"""Loading the customer and product tables from the text files they are delivered in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.plans.storage import write_version
from salesstar.session import checkpointed
from salesstar.sources.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, TEXT_LIMITS
from salesstar.sources.uploads import customer_dim, product_dim

# A field in double quotes, in which a doubled quote stands for one, or text without quotes and commas.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# Per target: its columns in the order of a line, the function that types them, and the declared widths.
TARGETS = {
    "customers": (CUSTOMER_COLUMNS, customer_dim, TEXT_LIMITS["customers"]),
    "products": (PRODUCT_COLUMNS, product_dim, TEXT_LIMITS["products"]),
}


def line_fields(line: Column) -> Column:
    """The fields of a comma-separated line as delivered, without their quotes; NULL if the line has another form."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",{FIELD}"), F.lit(1))
    plain = F.transform(fields, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.rlike(rf"\A{FIELD}(?:,{FIELD})*+\z"), plain)


def judged_lines(lines: DataFrame, target: str) -> DataFrame:
    """The distinct lines of ``target`` with its columns and a ``reason`` if they don't fit.

    Reasons are, in this order: ``form`` (quotes out of place), ``fields`` (a field too few or too many), ``id`` (none)
    and the first column whose text is longer than declared.
    """
    columns, typed, limits = TARGETS[target]
    place = ["file_name", "line_no", "line"]
    split = (lines.where(F.col("target") == target).dropDuplicates(["file_name", "line_no"])
             .select(*place, line_fields(F.col("line")).alias("fields")))
    raw = split.select(F.struct(*place, "fields").alias("delivered"), *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])
    known = typed(raw, "delivered")
    reason = (F.when(F.col("delivered.fields").isNull(), "form")
              .when(F.size("delivered.fields") != len(columns), "fields")
              .when(F.col(columns[0]).isNull(), "id"))
    for column in columns:
        reason = reason.when(F.char_length(column) > limits[column], column)
    return known.select(*[f"delivered.{c}" for c in place], *columns, reason.alias("reason"))


def load_dimensions_from_text(lines: DataFrame) -> dict[str, DataFrame]:
    """Write the customers, the products and the lines that don't fit (``set_aside``), each to a fresh folder.

    Of several fitting lines with one id, the last by file name and line number counts, as a whole.  Files
    delivered again change nothing.  Lines of other targets are ignored.
    """
    tables, aside = {}, []
    for target, (columns, _, _) in TARGETS.items():
        judged = checkpointed(judged_lines(lines, target))
        latest = F.max(F.struct("file_name", "line_no", *columns[1:])).alias("latest")
        tables[target] = write_version(
            judged.where("reason is null").groupBy(columns[0]).agg(latest)
            .select(columns[0], *[f"latest.{c}" for c in columns[1:]]), f"{target}_loaded")
        aside.append(judged.where("reason is not null").select(F.lit(target).alias("target"), "file_name", "line_no", "line", "reason"))
    tables["set_aside"] = write_version(aside[0].union(aside[1]), "dimension_lines_set_aside")
    return tables


def dimension_listing(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Both dimensions in one table: ``target``, ``id``, ``name`` and the columns of either, NULL where one lacks them."""
    renamed = [customers.withColumnsRenamed({"customer_id": "id", "customer_name": "name"}).withColumn("target", F.lit("customers")),
               products.withColumnsRenamed({"product_id": "id", "product_name": "name"}).withColumn("target", F.lit("products"))]
    return (renamed[0].unionByName(renamed[1], allowMissingColumns=True)
            .select("target", "id", "name", "segment", "city", "state", "region", "category", "sub_category"))
