"""A small hand-built star with rank ties, shared product names, tier bounds,
a missing month, a return and a NULL region.  All ids and names are made up."""

from datetime import date, datetime
from decimal import Decimal

from salesstar.sources import schemas

CUSTOMERS = [("C1", "West"), ("C2", "West"), ("C3", "East"), ("C4", "east"),
             ("C5", "north-east"), ("C6", None), ("C7", "South")]
PRODUCTS = [("P1", "Tech", "Phone"), ("P2", "Tech", "Phone"), ("P3", "Tech", "Printer"),
            ("P4", "Tech", "Mouse"), ("P5", "Tech", "Cable"), ("P6", "Tech", "Dock"),
            ("P7", "Home", "Chair"), ("P8", "Home", "Desk")]
LINES = [("O1", "2023-01-05", "C1", "P1", "600.00"), ("O1", "2023-01-05", "C1", "P2", "400.00"),
         ("O2", "2023-01-20", "C3", "P4", "100.00"), ("O3", "2023-02-10", "C2", "P5", "100.00"),
         ("O4", "2023-02-14", "C1", "P3", "500.00"), ("O5", "2023-04-01", "C6", "P7", "900.00"),
         ("O6", "2023-04-15", "C4", "P6", "99.99"), ("O7", "2023-04-20", "C2", "P7", "-50.00"),
         ("O8", "2023-04-30", "C5", "P7", "10.01")]
# Dirty additions: a repeated line, unknown and NULL ids, a NULL date and a NULL amount.
DIRTY = [("O1", "2023-01-05", "C1", "P1", "600.00"), ("O9", "2023-05-01", "C1", "P9", "10.00"),
         ("O10", "2023-05-02", "C9", "P1", "10.00"), ("O11", "2023-05-03", None, "P1", "10.00"),
         ("O12", "2023-05-04", "C1", None, "10.00"), ("O13", None, "C1", "P1", "10.00"),
         ("O14", "2023-05-05", "C7", "P8", None)]


def _line(i, row):
    order_id, day, customer, product, amount = row
    return (order_id, date.fromisoformat(day) if day else None, customer, product,
            Decimal(amount) if amount is not None else None, datetime(2024, 1, 1, 0, 0, i))


def customers(spark):
    return spark.createDataFrame([(c, None, None, None, None, r) for c, r in CUSTOMERS], schemas.CUSTOMERS)


def products(spark):
    return spark.createDataFrame([(p, c, None, n) for p, c, n in PRODUCTS], schemas.PRODUCTS)


def sales(spark, dirty=False):
    rows = LINES + (DIRTY if dirty else [])
    return spark.createDataFrame([_line(i, r) for i, r in enumerate(rows)], schemas.ORDER_LINES)
