"""Readers for the star and its feeds.

Every table is one Parquet dataset named after the table inside a base folder:
``<base>/order_lines.parquet`` and so on.  Readers apply the declared schema so a
drifting file fails loudly instead of changing types under the reports, and so
Parquet can push filters and prune columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesstar.sources import schemas

ORDER_LINES = "order_lines"
CUSTOMER_MASTER = "customer_master"
PRODUCT_CATALOG = "product_catalog"
CUSTOMER_UPDATES = "customer_updates"
LINE_UPLOADS = "line_uploads"
DIMENSION_FILES = "dimension_files"
KEYED_LINES = "keyed_lines"

SCHEMAS = {
    ORDER_LINES: schemas.ORDER_LINES,
    CUSTOMER_MASTER: schemas.CUSTOMERS,
    PRODUCT_CATALOG: schemas.PRODUCTS,
    CUSTOMER_UPDATES: schemas.CUSTOMER_UPDATES,
    LINE_UPLOADS: schemas.LINE_UPLOADS,
    DIMENSION_FILES: schemas.DIMENSION_FILES,
    KEYED_LINES: schemas.KEYED_LINES,
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of the star with its declared schema, from Parquet or CSV.

    CSV files carry a header line; dates are ``yyyy-MM-dd`` and arrival times
    ISO timestamps (``T`` or a space between date and time).  A CSV value that
    does not fit its declared type fails the read, so no job goes on with a NULL
    in its place; :func:`salesstar.sources.uploads.type_violations` on an
    all-text read counts such values.
    """
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(SCHEMAS[name]).option("header", True).option("mode", "FAILFAST")
                .option("dateFormat", "yyyy-MM-dd").csv(path))
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_LINES)


def customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_MASTER)


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PRODUCT_CATALOG)


def customer_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_UPDATES)


def line_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINE_UPLOADS)


def dimension_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DIMENSION_FILES)


def keyed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, KEYED_LINES)


@dataclass(frozen=True)
class Star:
    """The three tables every report reads."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame


def read_star(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Star:
    return Star(read_table(spark, base_dir, ORDER_LINES, fmt), read_table(spark, base_dir, PRODUCT_CATALOG, fmt),
                read_table(spark, base_dir, CUSTOMER_MASTER, fmt))
