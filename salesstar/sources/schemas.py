"""Declared schemas of the star and its feeds.

Tables are always read with these schemas, never inferred.  Text limits are the
declared column widths of the star (characters): 130 for a product name, 30 for
every other text column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Sums and running sums of money are carried at full decimal precision.
TOTAL = T.DecimalType(38, 2)

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", MONEY),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
])

LINE_UPLOADS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", T.StringType()),
])

DIMENSION_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("line", T.StringType()),
])

KEYED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", MONEY),
])

FACT_COLUMNS = [f.name for f in ORDER_LINES.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

# Declared text widths of the star, in characters.
TEXT_LIMITS = {
    "customers": {"customer_id": 30, "customer_name": 30, "segment": 30,
                  "city": 30, "state": 30, "region": 30},
    "products": {"product_id": 30, "category": 30, "sub_category": 30,
                 "product_name": 130},
    "sales": {"order_id": 30, "customer_id": 30, "product_id": 30},
}

# Largest absolute amount that fits numeric(10,2).
MAX_AMOUNT = "99999999.99"
