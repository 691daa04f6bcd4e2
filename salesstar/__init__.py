"""Retail sales analytics on Spark.

The library works on a three-table retail star -- order lines (the fact), a
customer master and a product catalog -- plus two delivery feeds: customer
changes and raw uploaded line files.  It types and checks the tables, audits and
repairs data quality, and produces product, region, trend and customer reports.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own relational operators, so Catalyst plans it and executors run it; nothing is
collected to the driver.  Jobs that read tables from a folder and write their
results live in :mod:`salesstar.plans.jobs`; streaming jobs live in
:mod:`salesstar.streaming.jobs`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
