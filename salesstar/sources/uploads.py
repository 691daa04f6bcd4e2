"""Typing raw uploaded line files.

Uploaded CSV lines arrive with every field as text.  A field is stripped of
leading and trailing spaces and empty text counts as missing.  The rules, in the
order a line is judged:

* ``order_id``: present, at most 30 characters;
* ``order_date``: a real calendar date written ``YYYY-MM-DD``;
* ``customer_id``: missing (then NULL) or at most 30 characters;
* ``product_id``: present, at most 30 characters;
* ``sales``: plain decimal notation (optional minus, digits, optional point and
  digits), rounded half away from zero to 2 places, absolute value at most
  99,999,999.99.

All of it is column expressions, so typing a file is one narrow map stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.sources import schemas
from salesstar.sources.schemas import MAX_AMOUNT, MONEY

ID_WIDTH = 30
# Accepted text forms: a calendar date and a plain decimal amount.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
FIELDS = ("order_id", "order_date", "customer_id", "product_id", "sales")


def stripped(col: str) -> Column:
    """The field without leading and trailing spaces; NULL stays NULL."""
    return F.trim(F.col(col))


def typed_date(text: Column) -> Column:
    """The date a ``YYYY-MM-DD`` text names, NULL unless it is a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def typed_amount(text: Column) -> Column:
    """The amount as decimal(10,2), rounded half away from zero; NULL unless it fits."""
    # The third decimal alone decides the rounding; more would round a value twice.
    digits = F.regexp_extract(text, r"^-?[0-9]+(\.[0-9]{1,3})?", 0)
    wide = F.when(text.rlike(AMOUNT_PATTERN), digits.try_cast("decimal(38,3)"))
    rounded = F.round(wide, 2)
    return F.when(F.abs(rounded) <= F.lit(MAX_AMOUNT).cast(MONEY), rounded.cast(MONEY))


def _id_ok(text: Column, required: bool) -> Column:
    present = text.isNotNull() & (text != "")
    fits = F.char_length(text) <= ID_WIDTH
    return (present & fits) if required else (~present | fits)


def _judged_fields():
    """Typed field expressions and the first failing field (``reason``) of a line."""
    t = {f: stripped(f) for f in FIELDS}
    typed = {
        "order_id": t["order_id"],
        "order_date": typed_date(t["order_date"]),
        "customer_id": F.when(t["customer_id"] != "", t["customer_id"]),
        "product_id": t["product_id"],
        "sales": typed_amount(t["sales"]),
    }
    reason = (F.when(~_id_ok(t["order_id"], True), "order_id")
              .when(typed["order_date"].isNull(), "order_date")
              .when(~_id_ok(t["customer_id"], False), "customer_id")
              .when(~_id_ok(t["product_id"], True), "product_id")
              .when(typed["sales"].isNull(), "sales"))
    return typed, reason


def type_upload_lines(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type each line; add ``status`` ('loaded' or 'quarantined') and ``reason``.

    ``reason`` is the first failing field in rule order; a quarantined line
    has NULL typed fields.  Ids keep their case; nothing is checked against a
    dimension.  The input should hold one row per (file_name, line_no).  With
    ``keep_raw`` the original texts follow as ``raw_<field>`` columns, so
    quarantined lines can be written with what was delivered.
    """
    typed, reason = _judged_fields()
    raw = [F.col(f).alias(f"raw_{f}") for f in FIELDS] if keep_raw else []
    staged = lines.select("file_name", "line_no", *[e.alias(f"_{f}") for f, e in typed.items()],
                          reason.alias("reason"), *raw)
    ok = F.col("reason").isNull()
    return staged.select(
        "file_name", "line_no",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in FIELDS],
        F.when(ok, "loaded").otherwise("quarantined").alias("status"), "reason",
        *[f"raw_{f}" for f in FIELDS if keep_raw])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): redelivered copies of a line are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def type_violations(lines: DataFrame) -> DataFrame:
    """Per field, the non-NULL values that do not fit the declared type; all rows count.

    Ids violate when longer than 30 characters after stripping; a date when
    it is not a real ``YYYY-MM-DD`` date; an amount when it is not plain
    decimal notation or does not fit numeric(10,2) after rounding.  Empty
    text violates for a date and an amount.  One aggregate pass.
    """
    t = {f: stripped(f) for f in FIELDS}
    bad = {
        "order_id": F.char_length(t["order_id"]) > ID_WIDTH,
        "order_date": t["order_date"].isNotNull() & typed_date(t["order_date"]).isNull(),
        "customer_id": F.char_length(t["customer_id"]) > ID_WIDTH,
        "product_id": F.char_length(t["product_id"]) > ID_WIDTH,
        "sales": t["sales"].isNotNull() & typed_amount(t["sales"]).isNull(),
    }
    counts = lines.agg(*[F.count_if(cond).alias(f) for f, cond in bad.items()])
    stacked = ", ".join(f"'{f}', `{f}`" for f in FIELDS)
    return counts.select(F.expr(f"stack({len(FIELDS)}, {stacked}) as (column_name, violation_count)")) \
        .select("column_name", F.col("violation_count").cast("bigint"))


def file_date(file_name: str) -> Column:
    """The date written in an upload's file name."""
    return F.try_to_date(F.regexp_extract(file_name, r"uploads/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def upload_file_audit(lines: DataFrame) -> DataFrame:
    """Per uploaded file: deliveries, distinct lines, loaded and quarantined lines, file date.

    ``deliveries`` is the most copies of any one line of the file.  Copies of
    a line are identical, so one aggregation per line both counts them and
    keeps the line's fields.
    """
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), *[F.any_value(f).alias(f) for f in FIELDS])
    _, reason = _judged_fields()
    judged = per_line.select("file_name", "_copies", reason.isNull().alias("_loaded"))
    return judged.groupBy("file_name").agg(
        F.max("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("_loaded")).alias("loaded_lines"),
        F.count_if(~F.col("_loaded")).alias("quarantined_lines"),
    ).select("file_name",
             file_date("file_name").alias("file_date"),
             "deliveries", "line_count", "loaded_lines", "quarantined_lines")


def typed_table(raw: DataFrame, schema, *kept: str) -> DataFrame:
    """An all-text table cast to ``schema`` with the upload rules, field by field; ``kept`` columns come first, unchanged.

    Text is stripped of surrounding spaces and empty text becomes NULL; dates
    must be real ``YYYY-MM-DD`` dates, amounts plain decimals that fit after
    rounding half away from zero, arrival times ISO timestamps.  A value that
    does not fit becomes NULL; count such values with :func:`type_violations`.
    Text widths are not cut: check them with the length checks before loading.
    """
    cols = []
    for field in schema.fields:
        text = F.trim(F.col(field.name).cast("string"))
        text = F.when(text != "", text)
        kind = field.dataType.typeName()
        if kind == "date":
            value = typed_date(text)
        elif kind == "decimal":
            value = typed_amount(text) if field.dataType == MONEY else text.try_cast(field.dataType)
        elif kind in ("timestamp_ntz", "timestamp"):
            value = text.try_cast(field.dataType)
        elif kind == "string":
            value = text
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*kept, *cols)


def customer_dim(raw: DataFrame, *kept: str) -> DataFrame:
    """The customer dimension typed from all-text columns."""
    return typed_table(raw, schemas.CUSTOMERS, *kept)


def product_dim(raw: DataFrame, *kept: str) -> DataFrame:
    """The product dimension typed from all-text columns."""
    return typed_table(raw, schemas.PRODUCTS, *kept)


def sales_fact(raw: DataFrame) -> DataFrame:
    """The order-line fact typed from all-text columns."""
    return typed_table(raw, schemas.ORDER_LINES)
