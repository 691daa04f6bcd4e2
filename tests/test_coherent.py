"""Forecasts that add up: against a direct least-squares solution and the company forecast."""

from collections import defaultdict

import numpy as np
import pytest
import star
from pyspark.sql import functions as F

from salesstar.operators import coherent, trends
from salesstar.operators.quality import standardize_region_case
from salesstar.sources import tables


def test_least_change_that_adds_up(spark):
    """Made-up forecasts that don't add up, one of them of size 0."""
    series = [("total", None, 100.0, 50.0), ("category", "a", 70.0, 30.0), ("category", None, 45.0, 12.0),
              ("region", "x", 20.0, 0.0), ("region", "y", 60.0, 25.0), ("region", "z", 5.0, 7.0)]
    base = spark.createDataFrame(series, "level string, name string, base_forecast double, size double")
    got = {(r.level, r.name): r.forecast_sales
           for r in coherent.reconciled(base.withColumn("sales_month", F.lit("2025-01-01").cast("date"))).collect()}
    value, size = (np.array([s[i] for s in series]) for i in (2, 3))
    # Total minus categories, and total minus regions, must be 0.
    rules = np.array([[1, -1, -1, 0, 0, 0], [1, 0, 0, -1, -1, -1]])
    spread = np.diag(size)
    expected = value - spread @ rules.T @ np.linalg.solve(rules @ spread @ rules.T, rules @ value)
    assert [got[s[:2]] for s in series] == pytest.approx(list(expected))


def test_levels_add_up_and_start_from_the_company_forecast(spark, data_root):
    base = f"{data_root}/sf0.001"
    sales, products = tables.order_lines(spark, base), tables.products(spark, base)
    customers = standardize_region_case(tables.customers(spark, base))
    rows = coherent.coherent_forecast(sales, products, customers).collect()
    sums = defaultdict(float)
    for r in rows:
        sums[r.sales_month, r.level] += r.forecast_sales
    months = sorted({r.sales_month for r in rows})
    assert len(months) == 12
    for month in months:
        assert sums[month, "category"] == pytest.approx(sums[month, "total"])
        assert sums[month, "region"] == pytest.approx(sums[month, "total"])
    matched = sales.join(products, "product_id", "left_semi").join(customers, "customer_id", "left_semi")
    company = {r.sales_month: r.forecast_sales for r in trends.monthly_sales_forecast(matched).collect()}
    assert {r.sales_month: r.base_forecast for r in rows if r.level == "total"} == pytest.approx(company)


def test_no_dated_line_gives_no_forecast(spark):
    undated = star.sales(spark).withColumn("order_date", F.lit(None).cast("date"))
    assert coherent.coherent_forecast(undated, star.products(spark), star.customers(spark)).count() == 0
